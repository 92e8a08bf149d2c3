"""Helpers shared by the tests."""


def rows(df):
    """The rows of ``df`` as sorted tuples, for order-insensitive comparison."""
    return sorted((tuple(r) for r in df.collect()), key=repr)
