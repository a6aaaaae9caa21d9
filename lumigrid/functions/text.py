"""Column expressions that parse numbers from run settings and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# At most 18 digits, so that every match fits a 64-bit integer.
_INTEGER_REGEX = r"[0-9]{1,18}"
_DECIMAL_REGEX = r"-?[0-9]+(?:\.[0-9]+)?"


def parse_unsigned_int(text: Column) -> Column:
    """Parse a string of only ASCII digits as an integer; return null for anything else."""
    return F.when(text.rlike(rf"\A{_INTEGER_REGEX}\z"), text.try_cast("long"))


def base_name(path: Column) -> Column:
    """Return the last component of a path."""
    return F.substring_index(path, "/", -1)


def stem(path: Column) -> Column:
    """Return the file name without its last extension."""
    return F.regexp_replace(base_name(path), r"\.[^.]*\z", "")


def file_number(path: Column, token: int = 2) -> Column:
    """Parse a file name's ``_``-separated token as an integer: 1 is the first, -1 the last."""
    return parse_unsigned_int(F.try_element_at(F.split(stem(path), "_"), F.lit(token)))


def parse_job_number(path: Column) -> Column:
    """Extract the job number from a run file named ``..._<job>.h5``; null for any other name."""
    return F.regexp_extract(path, rf"_({_INTEGER_REGEX})\.h5\z", 1).try_cast("long")


def parse_point_from_filename(path: Column) -> Column:
    """Parse a file name's first three numbers into an x, y, z struct; null if it has fewer."""
    numbers = F.regexp_extract_all(stem(path), F.lit(_DECIMAL_REGEX), 0)
    coordinates = [
        F.get(numbers, i).cast("double").alias(name) for i, name in enumerate("xyz")
    ]
    return F.when(F.size(numbers) >= 3, F.struct(*coordinates))
