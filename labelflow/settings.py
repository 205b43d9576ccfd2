"""Job settings and their defaults."""

from __future__ import annotations

from dataclasses import dataclass

from labelflow.errors import SettingsError

# The labels that a dataset is expected to use.
EXPECTED_LABELS = (
    "Anxiety",
    "Bipolar",
    "Depression",
    "Normal",
    "Personality disorder",
    "Stress",
    "Suicidal",
)

SERVED_MODEL_NAME = "statement-classifier"
RELEASE_ALIAS = "champion"

# Model version stages.
NO_STAGE = "None"
SERVED_STAGE = "Staging"
PRODUCTION_STAGE = "Production"
STAGES = (NO_STAGE, SERVED_STAGE, PRODUCTION_STAGE, "Archived")

# Run statuses.
RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"

# Job names used in the run log.
VALIDATION_JOB = "data_validation"
PREPROCESSING_JOB = "data_preprocessing"
TRAINING_JOB = "model_training_evaluation"
PROMOTION_JOB = "model_promotion"
PREDICTION_JOB = "batch_prediction"

ANALYZERS = ("word", "char", "char_wb")
MAIN_RULES, FULL_RULES = SENTIMENT_RULES = ("main", "full")
CLEANER_NAMES = ("strict", "light")
FILE_FORMATS = ("parquet", "csv")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise SettingsError(message)


def _require_one_of(value: str, choices: tuple[str, ...], name: str) -> None:
    _require(value in choices, f"{name} must be one of {', '.join(choices)}")


@dataclass(frozen=True)
class ValidationRules:
    """Data quality rules for a dataset. Both token limits are inclusive."""

    min_tokens: int = 2
    max_tokens: int = 200
    allowed_labels: tuple[str, ...] = EXPECTED_LABELS

    def __post_init__(self) -> None:
        _require(
            0 <= self.min_tokens <= self.max_tokens,
            "need 0 <= min_tokens <= max_tokens",
        )


@dataclass(frozen=True)
class SplitSettings:
    """Split settings: ``test_size`` is a fraction of all rows, ``val_size`` of non-test rows."""

    test_size: float = 0.2
    val_size: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        _require(0 < self.test_size < 1, "test_size must lie between 0 and 1")
        _require(0 < self.val_size < 1, "val_size must lie between 0 and 1")


@dataclass(frozen=True)
class PreprocessingSettings:
    """Settings for text cleaning, dataset splitting and the file format of the splits."""

    split: SplitSettings = SplitSettings()
    cleaner: str = "strict"
    split_format: str = "parquet"

    def __post_init__(self) -> None:
        _require_one_of(self.cleaner, CLEANER_NAMES, "cleaner")
        _require_one_of(self.split_format, FILE_FORMATS, "split_format")


@dataclass(frozen=True)
class TermSettings:
    """Settings for n-gram extraction and vocabulary selection.

    ``word`` extracts word n-grams, ``char`` extracts character n-grams, and ``char_wb`` extracts
    character n-grams within each space-padded word.
    """

    analyzer: str = "word"
    ngram_min: int = 1
    ngram_max: int = 2
    max_features: int = 60_000
    min_doc_count: int = 2

    def __post_init__(self) -> None:
        _require_one_of(self.analyzer, ANALYZERS, "analyzer")
        _require(
            1 <= self.ngram_min <= self.ngram_max, "need 1 <= ngram_min <= ngram_max"
        )
        _require(self.max_features >= 1, "max_features must be positive")

    @property
    def kind(self) -> tuple[str, int, int]:
        """The analyzer and n-gram range, as plain values that can be serialized for a task."""
        return self.analyzer, self.ngram_min, self.ngram_max


@dataclass(frozen=True)
class TrainingSettings:
    """Feature settings and the margin violation penalty ``c`` for a classifier."""

    c: float = 1.0
    terms: TermSettings = TermSettings()
    sentiment_weight: float = 1.0
    sentiment_rules: str = MAIN_RULES

    def __post_init__(self) -> None:
        _require(self.c > 0, "c must be positive")
        _require_one_of(self.sentiment_rules, SENTIMENT_RULES, "sentiment_rules")


@dataclass(frozen=True)
class QualityGate:
    """Minimum test metrics required to register a model."""

    min_accuracy: float = 0.70
    min_macro_f1: float = 0.70


@dataclass(frozen=True)
class ReleaseSettings:
    """Settings for every release stage, plus the target model name and alias."""

    rules: ValidationRules = ValidationRules()
    preprocessing: PreprocessingSettings = PreprocessingSettings()
    training: TrainingSettings = TrainingSettings()
    gate: QualityGate = QualityGate()
    model_name: str = SERVED_MODEL_NAME
    alias: str = RELEASE_ALIAS
