"""Dashboard totals and trends for coordinators.

Rows are always aggregated before window functions are applied, so a window partition holds at most
one row per calendar day or month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliefgrid.functions.dates import month_index, year_month
from reliefgrid.functions.numbers import sum_or_zero
from reliefgrid.functions.places import clean_place_name
from reliefgrid.functions.text import empty_to_null, normalize_whitespace, strip_upper
from reliefgrid.operators.lookup import join_null_safe


def compute_monthly_sector_trend(lake: DataFrame) -> DataFrame:
    """Aggregate records, people and cost by sector and month, with prior and cumulative cost."""
    start_date = F.col("start_date")
    sector_window = Window.partitionBy("sector_cluster").orderBy("month")
    return (
        lake.filter(start_date.isNotNull())
        .groupBy(
            "sector_cluster",
            year_month(start_date).alias("activity_month"),
            month_index(start_date).alias("month"),
        )
        .agg(
            F.count("*").alias("records"),
            sum_or_zero("individuals").alias("individuals"),
            sum_or_zero("total_cost").alias("total_cost"),
        )
        .withColumns(
            {
                "previous_cost": F.zeroifnull(
                    F.sum("total_cost").over(sector_window.rangeBetween(-1, -1))
                ),
                "cumulative_cost": F.sum("total_cost").over(sector_window),
            }
        )
        .drop("month")
    )


def compute_admin_area_rollup(lake: DataFrame) -> DataFrame:
    """Roll up assistance totals at the country, region, province and municipality levels."""
    area_columns = ["region_name", "prov_code", "mun_code"]
    measure_columns = ["beneficiaries", "individuals", "total_cost"]
    totals = [sum_or_zero(name).alias(name) for name in measure_columns]
    level = (
        F.when(F.grouping("region_name") == 1, "country")
        .when(F.grouping("prov_code") == 1, "region")
        .when(F.grouping("mun_code") == 1, "province")
        .otherwise("municipality")
    )
    return (
        lake.groupBy(*area_columns, "sector_cluster")
        .agg(F.count("*").alias("records"), *totals)
        .rollup(*area_columns)
        .agg(
            level.alias("area_level"),
            F.sum("records").alias("records"),
            *totals,
            F.count_distinct("sector_cluster").alias("sectors"),
        )
        .select("area_level", *area_columns, "records", *measure_columns, "sectors")
    )


def compute_partner_presence(lake: DataFrame) -> DataFrame:
    """Summarize each donor's coverage, date range and cost share by province and sector."""
    group_keys = ["prov_code", "sector_cluster"]
    partner = empty_to_null(F.upper(normalize_whitespace("implementing_partner")))
    presence = lake.groupBy(partner.alias("partner"), *group_keys).agg(
        F.count("*").alias("records"),
        F.count_distinct("mun_code").alias("municipalities"),
        F.min("start_date").cast("date").alias("first_date"),
        F.max("start_date").cast("date").alias("last_date"),
        F.sum("total_cost").alias("total_cost"),
    )
    group_costs = lake.groupBy(*group_keys).agg(F.sum("total_cost").alias("field_cost"))
    return join_null_safe(presence, group_costs, group_keys).select(
        *presence.columns, F.try_divide("total_cost", "field_cost").alias("cost_share")
    )


def find_coverage_gaps(lake: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Find municipalities with no deliveries in a sector and month when their province had some."""
    coverage_keys = ["prov_code", "sector_cluster", "activity_month"]
    served = (
        lake.withColumn("activity_month", year_month(F.col("start_date")))
        .select(*coverage_keys, "mun_code")
        .distinct()
        .dropna()
    )
    municipalities = gazetteer.select("adm2_new", "adm3_new").toDF(
        "prov_code", "mun_code"
    )
    municipality_window = Window.partitionBy("prov_code", "sector_cluster", "mun_code")
    running_window = municipality_window.orderBy("activity_month")
    return (
        served.select(*coverage_keys)
        .distinct()
        .join(municipalities.dropna().distinct(), "prov_code")
        .join(
            served.withColumn("served_in", F.col("activity_month")),
            [*coverage_keys, "mun_code"],
            "left",
        )
        .withColumn("last_served_month", F.max("served_in").over(running_window))
        .filter(F.col("served_in").isNull())
        .drop("served_in")
    )


def compute_people_reached(lake: DataFrame) -> DataFrame:
    """Compute the number of people reached per municipality and month.

    The same people receive several item types, so each village contributes only its highest
    per-item total to avoid double counting.
    """
    group_keys = ["mun_code", "activity_month"]
    sum_individuals = F.sum("individuals").alias("individuals")
    return (
        lake.dropna(subset=["start_date", "mun_code"])
        .filter(F.col("individuals") > 0)
        .withColumn("activity_month", year_month(F.col("start_date")))
        .groupBy(*group_keys, "barangay", "materials_service")
        .agg(sum_individuals)
        .withColumn("village", clean_place_name("barangay"))
        .groupBy(*group_keys, "village", "materials_service")
        .agg(sum_individuals)
        .groupBy(*group_keys, "village")
        .agg(F.max("individuals").alias("reach"), sum_individuals)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("villages"),
            F.sum("reach").alias("people_reached"),
            F.sum("individuals").alias("gross_individuals"),
        )
    )


def get_top_materials(lake: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most frequently delivered items in each province."""
    rank_window = Window.partitionBy("prov_code").orderBy(
        F.desc("records"), "materials_service"
    )
    return (
        lake.dropna(subset=["prov_code", "materials_service"])
        .groupBy("prov_code", "materials_service")
        .agg(
            F.count("*").alias("records"),
            F.sum("item_count").alias("item_count"),
            F.sum("total_cost").alias("total_cost"),
        )
        .withColumn("item_rank", F.row_number().over(rank_window))
        .filter(F.col("item_rank") <= top_n)
        .select(
            "prov_code",
            "item_rank",
            "materials_service",
            "records",
            "item_count",
            "total_cost",
        )
    )


def compute_daily_operations(deliveries: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day and cumulative quantities per chapter, intervention and unit."""
    day_number = F.unix_date("activity_day")
    daily_window = Window.partitionBy("chapter", "intervention_type", "unit").orderBy(
        day_number
    )
    return (
        deliveries.filter(F.col("start_date").isNotNull())
        .groupBy(
            empty_to_null(strip_upper("chapter")).alias("chapter"),
            "intervention_type",
            "unit",
            F.col("start_date").cast("date").alias("activity_day"),
        )
        .agg(
            F.sum("item_count").alias("qty"),
            sum_or_zero("beneficiaries").alias("beneficiaries"),
        )
        .withColumns(
            {
                "qty_7_days": F.sum("qty").over(daily_window.rangeBetween(-6, 0)),
                "qty_to_date": F.sum("qty").over(daily_window),
            }
        )
    )
