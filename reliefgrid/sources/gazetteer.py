"""The gazetteer: the official list of regions, provinces, municipalities and barangays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefgrid.functions.text import empty_to_null
from reliefgrid.settings import InvalidInputError
from reliefgrid.sinks.csv_files import read_csv

# Region name, followed by the code and cleaned name of the province and the municipality.
REQUIRED_COLUMNS = ("adm1_en", "adm2_new", "adm2_clean", "adm3_new", "adm3_clean")


def validate_gazetteer(gazetteer: DataFrame | None) -> DataFrame:
    """Validate that the gazetteer has the columns required for geocoding."""
    if gazetteer is None:
        raise InvalidInputError("Geocoding needs a gazetteer.")
    required = ("gaz_ord", *REQUIRED_COLUMNS)
    if missing := [name for name in required if name not in gazetteer.columns]:
        raise InvalidInputError(f"The gazetteer lacks the columns {missing}.")
    return gazetteer


def read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """Read a gazetteer CSV with case-insensitive headers. Codes stay strings to keep leading zeros.

    Row order breaks ties between matches. It can be inferred for a single file; a multi-file
    gazetteer must provide it in a ``gaz_ord`` column.
    """
    df = read_csv(spark, path)
    df = df.toDF(*[header.lower() for header in df.columns])
    if "gaz_ord" in df.columns:
        df = df.withColumn("gaz_ord", F.col("gaz_ord").cast("bigint"))
    elif len(df.inputFiles()) == 1:
        df = df.withColumn("gaz_ord", F.monotonically_increasing_id() + 1)
    admin_columns = [name for name in df.columns if name.startswith("adm")]
    return validate_gazetteer(df).withColumns(
        {name: empty_to_null(name) for name in admin_columns}
    )
