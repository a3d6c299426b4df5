"""Exceptions raised for invalid input data."""


class DataError(ValueError):
    """The input data prevents the job from producing a correct result."""


class MissingClassError(DataError):
    """The training data has no positive (purchase) or no negative (non-purchase) examples."""


class FeatureMismatchError(DataError):
    """A table's features do not match those the model was trained on."""
