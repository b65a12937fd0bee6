"""Column expressions for inspecting MLlib vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nonzero_entries(vector: Column) -> Column:
    """Return the vector's nonzero entries as an array of (position, entry) structs, sorted by position.

    Sparse vectors are not densified, so the cost does not grow with their dimension.
    """
    vector_struct = F.unwrap_udt(vector)
    entries = F.transform(
        vector_struct["values"],
        lambda value, i: F.struct(
            F.coalesce(F.get(vector_struct["indices"], i), i).alias("position"),
            value.alias("entry"),
        ),
    )
    return F.filter(entries, lambda pair: pair["entry"] != 0)
