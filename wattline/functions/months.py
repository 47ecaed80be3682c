"""Months written as ``YYYYMM``, as numbers that can be counted with."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattline.operators.quality import VALID_PERIOD


def month_number(periodo: Column) -> Column:
    """Months since year 0; NULL unless ``periodo`` is six ASCII digits with a month 01-12."""
    digits = F.when(periodo.rlike(VALID_PERIOD), periodo).try_cast("int")
    return F.floor(digits / 100).cast("int") * 12 + digits % 100 - 1


def month_text(number: Column) -> Column:
    """The month ``number`` as ``YYYYMM``."""
    return F.concat(F.lpad(F.floor(number / 12).cast("string"), 4, "0"), F.lpad((number % 12 + 1).cast("string"), 2, "0"))
