"""The command line: one command per job, which prints the record of its run as JSON."""

from __future__ import annotations

import json
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from labelflow import settings
from labelflow.cluster.session import build_session
from labelflow.errors import LabelflowError
from labelflow.functions.labels import allowed_labels
from labelflow.operators.classifier import Classifier
from labelflow.plans import (
    deliveries,
    predict,
    preprocess,
    promote,
    release,
    train,
    validate,
)
from labelflow.sources.labelled import INPUT_FORMATS, read_delivery_folder
from labelflow.sources.run_log import Run
from labelflow.sources.tables import read_table_stream
from labelflow.sources.workspace import Workspace
from labelflow.streaming.serving import ENDPOINTS, EndpointServer

_DEFAULTS = settings.ReleaseSettings()
_SPLIT = _DEFAULTS.preprocessing.split
_TERMS = _DEFAULTS.training.terms

_OPTIONS = {
    "workspace": {
        "required": True,
        "help": "shared folder for runs, models and the registry",
    },
    "catalog": {"help": "folder of tables with models and versions made elsewhere"},
    "input": {"required": True, "help": "file or folder to read"},
    "format": {
        "choices": INPUT_FORMATS,
        "help": "format of the input, if its name does not tell",
    },
    "run-id": {
        "help": "id of the run; a rerun replaces its output, but not a registered model"
    },
    "min-tokens": {
        "default": _DEFAULTS.rules.min_tokens,
        "help": "fewest tokens of a sound text",
    },
    "max-tokens": {
        "default": _DEFAULTS.rules.max_tokens,
        "help": "most tokens of a sound text",
    },
    "allowed-labels": {
        "default": "",
        "help": "JSON or comma list; blank for the expected labels",
    },
    "test-size": {"default": _SPLIT.test_size, "help": "share of all rows"},
    "val-size": {
        "default": _SPLIT.val_size,
        "help": "share of the rows that the test set leaves",
    },
    "seed": {"default": _SPLIT.seed, "help": "decides which rows go to which split"},
    "cleaner": {
        "default": "strict",
        "choices": settings.CLEANER_NAMES,
        "help": "text cleaner",
    },
    "split-format": {
        "default": "parquet",
        "choices": settings.FILE_FORMATS,
        "help": "of splits",
    },
    "preprocessing-run": {"help": "id of the run to train on, if not the latest"},
    "lexicon": {"required": True, "help": "Parquet table of token, kind and strength"},
    "c": {"default": _DEFAULTS.training.c, "help": "penalty on margin violations"},
    "analyzer": {
        "default": _TERMS.analyzer,
        "choices": settings.ANALYZERS,
        "help": "term unit",
    },
    "ngram-min": {"default": _TERMS.ngram_min, "help": "shortest term"},
    "ngram-max": {"default": _TERMS.ngram_max, "help": "longest term"},
    "max-features": {
        "default": _TERMS.max_features,
        "help": "most terms in the vocabulary",
    },
    "sentiment-weight": {
        "default": _DEFAULTS.training.sentiment_weight,
        "help": "0 turns it off",
    },
    "sentiment-rules": {
        "default": "main",
        "choices": settings.SENTIMENT_RULES,
        "help": "rule set",
    },
    "phrases": {
        "help": "Parquet table of phrase, kind and strength for the full rules"
    },
    "saved-model": {
        "help": "id or folder of a saved model, to use instead of the registry"
    },
    "model": {"default": settings.SERVED_MODEL_NAME, "help": "name in the registry"},
    "version": {"type": int, "help": "version of the model, if not the newest"},
    "alias": {"default": settings.RELEASE_ALIAS, "help": "alias to move"},
    "stage": {
        "default": settings.SERVED_STAGE,
        "choices": settings.STAGES,
        "help": "model stage",
    },
    "by-alias": {"help": "load the model by this alias instead of by its stage"},
    "clean": {
        "action": "store_true",
        "help": "clean texts as for training before scoring them",
    },
    "text": {"required": True, "nargs": "+", "help": "texts to classify"},
    "texts": {"required": True, "help": "Parquet table of text_id and text to score"},
    "release-id": {
        "required": True,
        "help": "give the same id again to continue after a stop",
    },
    "tables": {"required": True, "help": "folder of tables that holds score_requests"},
    "endpoint": {
        "default": ENDPOINTS[0],
        "choices": ENDPOINTS,
        "help": "calls to answer",
    },
    "every": {
        "help": "keep running and look for calls this often, such as '10 seconds'"
    },
}
_VALIDATION_OPTIONS = "min-tokens max-tokens allowed-labels"
_PREPROCESSING_OPTIONS = "test-size val-size seed cleaner split-format"
_TRAINING_OPTIONS = "lexicon c analyzer ngram-min ngram-max max-features sentiment-weight sentiment-rules model"
_MODEL_LOADING_OPTIONS = "model stage by-alias saved-model"


def _build_validation_rules(
    spark: SparkSession, args: Namespace
) -> settings.ValidationRules:
    labels = spark.range(1).select(allowed_labels(lit(args.allowed_labels))).first()[0]
    return settings.ValidationRules(args.min_tokens, args.max_tokens, tuple(labels))


def _build_preprocessing_settings(args: Namespace) -> settings.PreprocessingSettings:
    split = settings.SplitSettings(args.test_size, args.val_size, args.seed)
    return settings.PreprocessingSettings(split, args.cleaner, args.split_format)


def _build_training_settings(args: Namespace) -> settings.TrainingSettings:
    terms = settings.TermSettings(
        args.analyzer, args.ngram_min, args.ngram_max, args.max_features
    )
    return settings.TrainingSettings(
        args.c, terms, args.sentiment_weight, args.sentiment_rules
    )


def _load_model(workspace: Workspace, args: Namespace) -> Classifier:
    if args.saved_model:
        return workspace.load_saved(args.saved_model)[1]
    return workspace.load_version(args.model, args.stage, args.by_alias).model


def _validate(workspace: Workspace, args: Namespace) -> Run:
    """Profile a labelled data set, write its reports and give a verdict."""
    rules = _build_validation_rules(workspace.spark, args)
    options = {"file_format": args.format}
    return validate.validate(
        workspace, args.input, rules, run_id=args.run_id, **options
    )


def _validate_files(workspace: Workspace, args: Namespace) -> Run:
    """Validate each CSV file in a folder on its own."""
    files = read_delivery_folder(workspace.spark, args.input)
    rules = _build_validation_rules(workspace.spark, args)
    return deliveries.validate_files(workspace, files, rules, run_id=args.run_id)


def _preprocess(workspace: Workspace, args: Namespace) -> Run:
    """Clean, deduplicate, encode and split a labelled data set."""
    options = {"file_format": args.format, "run_id": args.run_id}
    return preprocess.preprocess(
        workspace, args.input, _build_preprocessing_settings(args), **options
    )


def _preprocess_files(workspace: Workspace, args: Namespace) -> Run:
    """Preprocess a folder of CSV files with differing headers as one data set."""
    files = read_delivery_folder(workspace.spark, args.input)
    return deliveries.preprocess_files(
        workspace, files, _build_preprocessing_settings(args), run_id=args.run_id
    )


def _train(workspace: Workspace, args: Namespace) -> Run:
    """Train and evaluate a classifier, and register it if it passes the gate."""
    source_run_id = args.preprocessing_run
    options = {
        "model_name": args.model,
        "phrases_path": args.phrases,
        "run_id": args.run_id,
    }
    return train.train(
        workspace,
        args.lexicon,
        source_run_id,
        _build_training_settings(args),
        **options,
    ).run


def _promote(workspace: Workspace, args: Namespace) -> Run:
    """Point an alias at a version of a model."""
    return promote.promote(workspace, args.model, args.alias, version=args.version)


def _transition_stage(workspace: Workspace, args: Namespace) -> Run:
    """Move a version of a model to a stage."""
    return promote.move_to_stage(
        workspace, args.model, args.stage, version=args.version
    )


def _predict(workspace: Workspace, args: Namespace) -> Run:
    """Score a table of texts with a registered or a saved model."""
    options = {"clean": args.clean, "run_id": args.run_id}
    if args.saved_model:
        return predict.predict_with_saved_models(
            workspace, args.texts, [args.saved_model], **options
        )
    options["alias"] = args.by_alias
    return predict.predict_texts(
        workspace, args.texts, args.model, args.stage, **options
    )


def _classify(workspace: Workspace, args: Namespace) -> list[dict[str, str]]:
    """Try a model on texts given on the command line."""
    labels = predict.predict_text_list(
        workspace.spark, args.text, _load_model(workspace, args), args.clean
    )
    return [
        {"text": text, "prediction": label} for text, label in zip(args.text, labels)
    ]


def _release(workspace: Workspace, args: Namespace) -> release.Release:
    """Run all stages, from labelled data to the predictions of the released model."""
    stage_settings = (
        _build_validation_rules(workspace.spark, args),
        _build_preprocessing_settings(args),
        _build_training_settings(args),
    )
    release_settings = settings.ReleaseSettings(
        *stage_settings, model_name=args.model, alias=args.alias
    )
    return release.release(
        workspace,
        args.release_id,
        args.input,
        args.lexicon,
        args.texts,
        release_settings,
    )


def _serve(workspace: Workspace, args: Namespace) -> dict[str, str]:
    """Answer the logged calls to one endpoint as a stream."""
    spark = workspace.spark
    model = _load_model(workspace, args)
    output_dir = f"{workspace.root}/serving/{args.endpoint.strip('/') or 'form'}"
    server = EndpointServer(spark, output_dir, model, args.endpoint)
    server.start(
        read_table_stream(spark, args.tables, "score_requests"), args.every
    ).awaitTermination()
    return {"answers": server.answers.path, "rejected": server.rejected.path}


_COMMANDS = {
    "validate": (_validate, f"input format {_VALIDATION_OPTIONS} run-id"),
    "validate-files": (_validate_files, f"input {_VALIDATION_OPTIONS} run-id"),
    "preprocess": (_preprocess, f"input format {_PREPROCESSING_OPTIONS} run-id"),
    "preprocess-files": (_preprocess_files, f"input {_PREPROCESSING_OPTIONS} run-id"),
    "train": (_train, f"preprocessing-run {_TRAINING_OPTIONS} phrases run-id"),
    "promote": (_promote, "model alias version"),
    "stage": (_transition_stage, "model stage version"),
    "predict": (_predict, f"texts {_MODEL_LOADING_OPTIONS} clean run-id"),
    "classify": (_classify, f"text {_MODEL_LOADING_OPTIONS} clean"),
    "release": (
        _release,
        f"release-id input texts {_VALIDATION_OPTIONS} {_PREPROCESSING_OPTIONS} {_TRAINING_OPTIONS} alias",
    ),
    "serve": (_serve, f"tables endpoint every {_MODEL_LOADING_OPTIONS}"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="labelflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, formatter_class=ArgumentDefaultsHelpFormatter
        )
        subparser.set_defaults(job=job)
        for option in ("workspace", "catalog", *options.split()):
            spec = _OPTIONS[option]
            type_kwargs = {"type": type(spec["default"])} if "default" in spec else {}
            subparser.add_argument(f"--{option}", **spec, **type_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = args.job(Workspace(spark, args.workspace, args.catalog), args)
    except LabelflowError as error:
        raise SystemExit(f"error: {error}") from error
    print(json.dumps(result, default=asdict, indent=2, ensure_ascii=False))
