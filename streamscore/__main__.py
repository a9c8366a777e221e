"""Command line: train a classifier from a folder of tables, or serve a topic.

    python -m streamscore train-clinical --tables DIR --model DIR
    python -m streamscore train-reviews  --tables DIR --model DIR
    python -m streamscore serve-clinical --model DIR --checkpoint DIR
        (--kafka HOST:PORT | --inbox DIR --outbox DIR) [--every SECONDS]
    python -m streamscore serve-reviews  ... (same options)
    python -m streamscore query NAME --tables DIR [--out DIR]

Training prints the metrics row and saves the artifacts under ``--model``
(``pipeline`` for the clinical model; ``featurizer`` and ``classifier`` for
the text model). Serving loads them once and appends one verdict message per
scorable input message; without ``--every`` it processes what is available
and stops, with it it runs until interrupted.
"""

from __future__ import annotations

import argparse
import sys

from streamscore.schema import (
    CLINICAL, CLINICAL_INPUT_TOPIC, CLINICAL_OUTPUT_TOPIC, REVIEW_INPUT_TOPIC,
    REVIEW_OUTPUT_TOPIC)


def _transports(args):
    from streamscore.sources.topics import FileTransport, KafkaTransport
    if args.kafka:
        kafka = KafkaTransport(args.kafka, fail_on_data_loss=not args.tolerate_loss)
        return kafka, kafka
    return FileTransport(args.inbox), FileTransport(args.outbox)


def _trigger(args):
    return {"processingTime": f"{args.every} seconds"} if args.every else None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="streamscore", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("train-clinical", "train-reviews"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--model", required=True)
    for name in ("serve-clinical", "serve-reviews"):
        p = sub.add_parser(name)
        p.add_argument("--model", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--kafka")
        p.add_argument("--tolerate-loss", action="store_true")
        p.add_argument("--inbox")
        p.add_argument("--outbox")
        p.add_argument("--every", type=int)
    p = sub.add_parser("query")
    p.add_argument("name")
    p.add_argument("--tables", required=True)
    p.add_argument("--out")
    args = parser.parse_args(argv)

    from streamscore.session import build_session
    spark = build_session("streamscore")

    if args.command == "train-clinical":
        from streamscore.plans import clinical
        trained = clinical.train_tabular_classifier(
            clinical.load_records(spark, args.tables), CLINICAL,
            artifact=f"{args.model}/pipeline", profile=f"{args.model}/profile")
        trained.summary().show(truncate=False)
    elif args.command == "train-reviews":
        from streamscore.plans import reviews
        trained = reviews.train_text_classifier(reviews.load_reviews(spark, args.tables),
                                                reviews.load_stop_words(spark, args.tables))
        reviews.save_text_models(trained, f"{args.model}/featurizer", f"{args.model}/classifier")
        trained.summary().show(truncate=False)
    elif args.command in ("serve-clinical", "serve-reviews"):
        from streamscore.sources.artifacts import load_classifier, load_pipeline
        from streamscore.sources.topics import stream_topic
        from streamscore.streaming import serve
        source, sink = _transports(args)
        if args.command == "serve-clinical":
            model = load_pipeline(f"{args.model}/pipeline")
            verdicts = serve.clinical_verdicts(
                stream_topic(spark, source, CLINICAL_INPUT_TOPIC), model)
            topic = CLINICAL_OUTPUT_TOPIC
        else:
            featurizer = load_pipeline(f"{args.model}/featurizer")
            classifier = load_classifier(f"{args.model}/classifier")
            verdicts = serve.review_verdicts(
                stream_topic(spark, source, REVIEW_INPUT_TOPIC), featurizer, classifier)
            topic = REVIEW_OUTPUT_TOPIC
        query = serve.start(verdicts, sink, topic, args.checkpoint, _trigger(args))
        serve.run_to_end(query)
    else:
        from streamscore.plans import clinical, reviews, topics
        for module in (clinical, reviews, topics):
            fn = getattr(module, args.name, None)
            if callable(fn):
                break
        else:
            parser.error(f"unknown query {args.name}")
        df = fn(spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
