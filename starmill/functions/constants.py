"""Small lookup tables as single literals."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map that Spark constant-folds into one literal. `lit` would build an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
