"""Enrich the stored mart with geography from the registry and risk scores from the model."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplymart.jobs.loading import rewrite_files_with_flags
from supplymart.plans import geography
from supplymart.risk import analysis
from supplymart.risk.features import unscored, with_categories
from supplymart.risk.model import RiskModel
from supplymart.sources.scratch import materialize
from supplymart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def enrich_locations(warehouse: Warehouse, registry: DataFrame) -> dict[str, int]:
    """Overwrite the geography columns of every destination and return destination counts by match type."""
    counts = geography.count_matches(update_geography(warehouse, registry))
    log.info("destinations placed: %s", counts)
    return counts


def update_geography(warehouse: Warehouse, registry: DataFrame) -> DataFrame:
    """Update geography from the registry and return the match results. Only files with changed values are rewritten."""
    table = warehouse.mart("dim_ubicacion")
    matches_df = materialize(
        geography.place_destinations(table.read(), registry), "placed"
    )
    geo_struct = F.struct(*geography.GEOGRAPHY)
    current_df = table.locate("id_ubicacion", *geography.GEOGRAPHY)
    changed_df = current_df.join(
        matches_df.select("id_ubicacion", geo_struct.alias("new")), "id_ubicacion"
    ).filter(geo_struct != F.col("new"))
    table.rewrite(
        table.files_of(changed_df),
        lambda locations: geography.enriched_locations(locations, matches_df),
    )
    return matches_df


def score_pending(warehouse: Warehouse, model: RiskModel) -> DataFrame:
    """Score unscored facts and return all facts with a `scored_now` flag.

    Only files containing facts that can be scored are rewritten. If there are none, nothing is written.
    """
    table = warehouse.mart("fact_distribucion")
    star = warehouse.star()
    files = find_files_to_score(warehouse)
    log.info("%d files hold facts to be scored", len(files))
    if not files:
        return table.read().withColumn("scored_now", F.lit(False))
    return rewrite_files_with_flags(
        table, files, lambda facts: model.fill_scores(facts, star)
    ).fillna(False, "scored_now")


def find_files_to_score(warehouse: Warehouse) -> list[str]:
    """Return the files containing unscored facts that match both the location and strategy dimensions.

    Facts are reduced to their distinct dimension keys per file before the join.
    """
    table = warehouse.mart("fact_distribucion")
    unscored_df = unscored(table.locate("id_ubicacion", "id_estrategia", "riesgo_sal"))
    return table.files_of(
        with_categories(unscored_df.distinct(), warehouse.star(), hot_places=())
    )


def enrich_and_score(
    warehouse: Warehouse, registry: DataFrame, model: RiskModel
) -> DataFrame:
    """Enrich first so the model uses corrected locations, then score and summarize risk by department."""
    enrich_locations(warehouse, registry)
    return analysis.summarize_risk_by_department(
        score_pending(warehouse, model), warehouse.star().locations
    )
