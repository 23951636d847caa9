"""Display labels and normalized comparison keys. Everywhere else, text is compared exactly."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat,
    lit,
    lower,
    replace,
    split,
)

from rankshelf.functions import ColumnOrName


def product_label(brand: ColumnOrName = "brand", name: ColumnOrName = "name") -> Column:
    """Concatenate brand and title with a space. Return null if either is null."""
    return concat(brand, lit(" "), name)


def normalize_spelling(text: ColumnOrName) -> Column:
    """Lowercase text and remove spaces, so that spelling variants share one key."""
    return replace(lower(text), lit(" "))


def tokenize_title(title: ColumnOrName) -> Column:
    """Split a title on spaces, tabs and newlines into distinct lowercase tokens."""
    return array_distinct(array_remove(split(lower(title), "[ \t\n]"), ""))
