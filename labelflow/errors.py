"""Exceptions raised when a job cannot continue."""


class LabelflowError(Exception):
    """Base class for all labelflow exceptions."""


class SettingsError(LabelflowError, ValueError):
    """A setting is missing or out of range."""


class InputError(LabelflowError, ValueError):
    """An input is malformed."""


class ColumnMappingError(InputError):
    """The text or label column of an input cannot be identified."""


class SplitError(LabelflowError, ValueError):
    """The data is too small for a stratified split."""


class TrainingError(LabelflowError):
    """No classifier can be fitted on the data."""


class RunNotFoundError(LabelflowError, LookupError):
    """A job needs the output of a run that has not finished."""


class ModelNotFoundError(LabelflowError, LookupError):
    """The requested model or model version does not exist."""
