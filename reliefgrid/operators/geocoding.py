"""Geocode free-text place names to official codes, matching each level within its parent area.

Only distinct spellings are cleaned and scored, so the cost scales with the number of spellings
rather than the number of rows.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliefgrid.functions.places import clean_place_name, normalize_for_scoring
from reliefgrid.functions.similarity import WeightedRatio
from reliefgrid.operators.lookup import Lookup
from reliefgrid.operators.similarity_join import NameIndex
from reliefgrid.settings import DEFAULT_SETTINGS, Settings
from reliefgrid.workspace import materialize, run_concurrently


@dataclass(frozen=True)
class AdminLevel:
    """An administrative level and its name, code and parent code columns in the gazetteer."""

    name: str
    name_column: str
    code_column: str
    parent_column: str | None = None


PROVINCE = AdminLevel("province", "adm2_clean", "adm2_new")
MUNICIPALITY = AdminLevel("municipality", "adm3_clean", "adm3_new", "adm2_new")
BARANGAY = AdminLevel("barangay", "adm4_clean", "adm4_new", "adm3_new")


def area_candidates(gazetteer: DataFrame, level: AdminLevel) -> DataFrame:
    """Deduplicate a level's names within each parent, keeping the code from the first row.

    ``codes`` counts the distinct codes that share the name; only the first can ever be matched.
    """
    required_cols = [
        column for column in (level.name_column, level.parent_column) if column
    ]
    parent_code = (
        F.col(level.parent_column)
        if level.parent_column
        else F.lit(None).cast("string")
    )
    return (
        gazetteer.dropna(subset=required_cols)
        .groupBy(
            F.lit(level.name).alias("area_level"),
            parent_code.alias("parent_code"),
            F.col(level.name_column).alias("clean_name"),
        )
        .agg(
            F.min_by(level.code_column, "gaz_ord").alias("area_code"),
            F.min_by("adm1_en", "gaz_ord").alias("region_name"),
            F.min("gaz_ord").alias("gaz_ord"),
            F.count_distinct(level.code_column).alias("codes"),
        )
    )


def report_candidates(gazetteer: DataFrame) -> DataFrame:
    """Return the provinces and municipalities that report rows can be matched to."""
    return area_candidates(gazetteer, PROVINCE).union(
        area_candidates(gazetteer, MUNICIPALITY)
    )


def _build_area_index(
    gazetteer: DataFrame, level: AdminLevel, settings: Settings, **renamed: str
) -> NameIndex:
    """Index a level's names. ``renamed`` maps the ``area_candidates`` columns to keep to aliases."""
    candidates_df = area_candidates(gazetteer, level).select(
        normalize_for_scoring(F.col("clean_name")).alias("candidate"),
        "gaz_ord",
        *[F.col(column).alias(alias) for column, alias in renamed.items()],
    )
    blocking_cols = [renamed["parent_code"]] if level.parent_column else []
    return NameIndex(candidates_df, WeightedRatio(settings.place_cutoff), blocking_cols)


def _with_probe(df: DataFrame, name_col: str, settings: Settings) -> DataFrame:
    clean_name = clean_place_name(name_col, settings.expand_saints)
    return df.withColumn("probe", normalize_for_scoring(clean_name))


@dataclass(frozen=True)
class PlaceCodes:
    """Lookups from raw province and municipality names to their matched codes."""

    provinces: Lookup
    municipalities: Lookup

    @property
    def is_broadcast(self) -> bool:
        """Whether both lookups are broadcast, so that joining them needs no shuffle."""
        return self.provinces.is_broadcast and self.municipalities.is_broadcast

    def join(self, df: DataFrame) -> DataFrame:
        """Add ``region_name``, ``prov_code`` and ``mun_code`` without dropping or duplicating rows."""
        return self.municipalities.join(self.provinces.join(df))


class Geocoder:
    """A reusable search index over a gazetteer's provinces and municipalities."""

    def __init__(self, gazetteer: DataFrame, settings: Settings = DEFAULT_SETTINGS):
        build_index = partial(_build_area_index, gazetteer, settings=settings)
        self._settings = settings
        self._provinces, self._municipalities = run_concurrently(
            gazetteer.sparkSession,
            lambda: build_index(
                PROVINCE, region_name="region_name", area_code="prov_code"
            ),
            lambda: build_index(
                MUNICIPALITY, parent_code="prov_code", area_code="mun_code"
            ),
        )

    def codes_for(self, df: DataFrame) -> PlaceCodes:
        """Match the ``province`` and ``municipality`` columns of a materialized DataFrame.

        Municipalities are only matched within the matched province, because many share a name.
        """
        province_lookup = self._search(self._provinces, df, "province")
        matched_df = province_lookup.join(
            df.select("province", "municipality"), "inner"
        )
        municipality_lookup = self._search(
            self._municipalities, matched_df, "municipality", "prov_code"
        )
        return PlaceCodes(province_lookup, municipality_lookup)

    def _search(
        self, index: NameIndex, df: DataFrame, name_col: str, *blocking_cols: str
    ) -> Lookup:
        probes_df = _with_probe(
            df.select(name_col, *blocking_cols).distinct(), name_col, self._settings
        )
        best_matches_df = index.best_matches(probes_df, earliest_by="gaz_ord")
        return Lookup.build(
            best_matches_df.drop("gaz_ord", "score"), name_col, *blocking_cols
        )


def geocode(
    df: DataFrame, gazetteer: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the region name and area codes for each row's ``province`` and ``municipality``."""
    materialized_df, geocoder = run_concurrently(
        df.sparkSession, lambda: materialize(df), lambda: Geocoder(gazetteer, settings)
    )
    return geocoder.codes_for(materialized_df).join(materialized_df)


def geocode_barangays(
    df: DataFrame, gazetteer: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the barangay code and row count for each distinct ``mun_code`` and ``barangay``."""
    key_cols = ["mun_code", "barangay"]
    counts_df = (
        df.dropna(subset=key_cols).groupBy(*key_cols).agg(F.count("*").alias("records"))
    )
    aliases = {
        "parent_code": "mun_code",
        "area_code": "barangay_code",
        "clean_name": "matched_name",
    }
    barangays_df, index = run_concurrently(
        df.sparkSession,
        lambda: materialize(counts_df),
        lambda: _build_area_index(gazetteer, BARANGAY, settings, **aliases),
    )
    probes_df = _with_probe(barangays_df.select(*key_cols), "barangay", settings)
    geocoded_df = barangays_df.join(
        index.best_matches(probes_df, earliest_by="gaz_ord"), key_cols, "left"
    )
    return geocoded_df.select(
        *key_cols, "barangay_code", "matched_name", "score", "records"
    )


def rank_province_candidates(
    df: DataFrame, gazetteer: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the gazetteer matches for each cleaned ``province``. Rank 1 is the selected match."""
    clean_name = clean_place_name("province", settings.expand_saints)
    names_df = (
        df.select("province")
        .distinct()
        .select(clean_name.alias("clean_name"))
        .distinct()
    )
    rank_window = Window.partitionBy("probe", "clean_name").orderBy(
        F.desc("score"), "gaz_ord"
    )
    return (
        _build_area_index(gazetteer, PROVINCE, settings, clean_name="adm2_clean")
        .matches(
            names_df.withColumn("probe", normalize_for_scoring(F.col("clean_name")))
        )
        .withColumn("candidate_rank", F.row_number().over(rank_window))
        .select("clean_name", "adm2_clean", "score", "candidate_rank")
    )
