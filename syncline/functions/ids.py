"""Parse and build record ids of the form ``<module prefix>x<number>``."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, substring_index

from syncline.functions.json_values import ColumnOrName, as_column

_SEPARATOR = "x"


def id_prefix(record_id: ColumnOrName) -> Column:
    """Return the substring before the first ``x``, or the whole id if it has no ``x``."""
    return substring_index(record_id, _SEPARATOR, 1)


def parse_id_number(record_id: ColumnOrName) -> Column:
    """Parse the segment after the first ``x`` as a bigint. Return null unless it is 1 to 18 ASCII digits."""
    return regexp_extract(record_id, r"\A[^x]*x([0-9]{1,18})(?:x|\z)", 1).try_cast(
        "bigint"
    )


def make_id(prefix: ColumnOrName, number: ColumnOrName) -> Column:
    return concat(prefix, lit(_SEPARATOR), as_column(number).cast("string"))
