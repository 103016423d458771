"""Linking destinations to the facility registry."""

from pyspark.sql import DataFrame, SparkSession

from supplymart.jobs import enrichment, source_files
from supplymart.plans import geography
from supplymart.plans.registry import comparable_names, summarize_quality_by_department
from supplymart.queries import sql_terms as sql
from supplymart.queries.inputs import read, create_warehouse_with_mart
from supplymart.sources.landing import filter_csv_files


def _read_locations_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read(spark, data_dir, "dim_ubicacion"), read(
        spark, data_dir, "facility_registry"
    )


NORMALIZED_NAMES_SQL = f"""
SELECT src_seq, {sql.normalize_name("nombre")} AS nombre_normalizado,
       [word FOR word IN string_split(nombre_normalizado, ' ') IF length(word) > 3] AS tokens
FROM facility_registry
"""


def normalize_facility_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and tokenise registry names for matching."""
    return comparable_names(read(spark, data_dir, "facility_registry"))


BEST_CANDIDATES_SQL = f"""
WITH destinations AS MATERIALIZED (
    SELECT id_ubicacion, codigo_destino, {sql.normalize_name("punto_destino")} AS name,
           [word FOR word IN string_split(name, ' ') IF length(word) > 3] AS words
    FROM dim_ubicacion WHERE id_ubicacion > 0),
names AS MATERIALIZED ({NORMALIZED_NAMES_SQL})
SELECT * FROM (
    SELECT id_ubicacion, 1 AS tier, src_seq FROM destinations JOIN facility_registry ON cod_ue = codigo_destino
    UNION ALL
    SELECT id_ubicacion, 2, src_seq FROM destinations JOIN names ON nombre_normalizado = name AND name <> ''
    UNION ALL
    SELECT id_ubicacion, 3, src_seq
    FROM (SELECT id_ubicacion, len(words) AS needed, unnest(words) AS word FROM destinations)
         JOIN names ON contains(nombre_normalizado, word)
    GROUP BY id_ubicacion, src_seq, needed HAVING count(*) = needed)
QUALIFY tier = min(tier) OVER (PARTITION BY id_ubicacion)
"""

DESTINATION_MATCHES_SQL = f"""
SELECT id_ubicacion, tier,
       CASE WHEN tier = 1 THEN 'codigo' WHEN tier > 1 THEN 'nombre' ELSE 'externo' END AS tipo_match,
       registry_seq, cod_ue
FROM dim_ubicacion
     LEFT JOIN (SELECT id_ubicacion, tier, min(src_seq) AS registry_seq FROM ({BEST_CANDIDATES_SQL}) GROUP BY ALL)
          USING (id_ubicacion)
     LEFT JOIN facility_registry ON src_seq = registry_seq
WHERE id_ubicacion > 0
"""


def match_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each destination to a registry row by code, name or name tokens, and report the match tier."""
    locations, registry = _read_locations_and_registry(spark, data_dir)
    return geography.with_registry_columns(
        geography.match_destinations(locations, registry), registry, "cod_ue"
    )


ENRICHED_LOCATIONS_SQL = f"""
SELECT * FROM dim_ubicacion WHERE id_ubicacion <= 0
UNION ALL
SELECT id_ubicacion, codigo_destino, disa_diresa, punto_destino,
       if(tier IS NULL, 'INSTITUCIÓN EXTERNA / NO APLICA', upper({sql.strip_whitespace("r.departamento")})),
       if(tier IS NULL, 'LABORATORIO PRIVADO / PROVEEDOR', upper({sql.strip_whitespace("r.provincia")})),
       if(tier IS NULL, 'LABORATORIO PRIVADO / PROVEEDOR', upper({sql.strip_whitespace("r.distrito")})),
       {sql.parse_coordinate("norte", "DECIMAL(12,8)")}, {sql.parse_coordinate("este", "DECIMAL(12,8)")}
FROM dim_ubicacion JOIN ({DESTINATION_MATCHES_SQL}) USING (id_ubicacion)
     LEFT JOIN facility_registry r ON src_seq = registry_seq
"""


def enrich_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite every destination's geography from the registry, and return the updated dimension."""
    warehouse = create_warehouse_with_mart(spark, data_dir)
    enrichment.enrich_locations(warehouse, read(spark, data_dir, "facility_registry"))
    return warehouse.star().locations


def enrich_from_registry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich destinations directly from the registry landing files, and report the source record each one matched."""
    files = filter_csv_files(read(spark, data_dir, "landing_files"))
    enriched = source_files.enrich_from_registry_files(
        create_warehouse_with_mart(spark, data_dir), files
    )
    report = enriched.select(
        "id_ubicacion", "tipo_match", "file_id", "record_no", *geography.GEOGRAPHY
    )
    return report.withColumnRenamed("record_no", "source_record_no")


DEPARTMENT_MOVES_SQL = f"""
SELECT s.departamento AS departamento_anterior, e.departamento AS departamento_nuevo,
       count(DISTINCT s.id_ubicacion) AS destinos, count(id_hecho) AS despachos,
       coalesce(sum(monto_total), 0)::DECIMAL(24,2) AS monto_total
FROM dim_ubicacion s JOIN ({ENRICHED_LOCATIONS_SQL}) e USING (id_ubicacion)
     LEFT JOIN fact_distribucion USING (id_ubicacion)
WHERE s.departamento IS DISTINCT FROM e.departamento GROUP BY 1, 2
"""


def enrichment_department_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the destinations, dispatches and amounts that enrichment would reassign between departments."""
    locations, registry = _read_locations_and_registry(spark, data_dir)
    enriched = geography.enriched_locations(
        locations, geography.place_destinations(locations, registry)
    )
    return geography.department_moves(
        locations, enriched, read(spark, data_dir, "fact_distribucion")
    )


MATCH_METRICS_SQL = f"""
SELECT tipo_match, count(DISTINCT m.id_ubicacion) AS destinos, count(id_hecho) AS despachos
FROM (VALUES ('codigo'), ('nombre'), ('externo')) kinds (tipo_match)
     LEFT JOIN ({DESTINATION_MATCHES_SQL}) m USING (tipo_match) LEFT JOIN fact_distribucion USING (id_ubicacion)
GROUP BY ALL
"""


def match_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count destinations and dispatches by match type: code, name or unmatched."""
    matches = geography.match_destinations(
        *_read_locations_and_registry(spark, data_dir)
    )
    return geography.match_metrics(matches, read(spark, data_dir, "fact_distribucion"))


AMBIGUOUS_MATCHES_SQL = f"""
SELECT id_ubicacion, tier, count(*) AS candidates, min(src_seq) AS registry_seq,
       count(DISTINCT upper({sql.strip_whitespace("departamento")})) AS departments
FROM ({BEST_CANDIDATES_SQL}) JOIN facility_registry USING (src_seq) GROUP BY ALL HAVING count(*) > 1
"""


def ambiguous_destination_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return destinations where registry order broke a tie between candidates, for manual review."""
    return geography.ambiguous_matches(*_read_locations_and_registry(spark, data_dir))


NEAR_MATCHES_SQL = f"""
WITH unmatched AS MATERIALIZED (
    SELECT id_ubicacion, punto_destino, {sql.normalize_name("punto_destino")} AS name
    FROM dim_ubicacion JOIN ({DESTINATION_MATCHES_SQL}) USING (id_ubicacion) WHERE tier IS NULL AND length(name) >= 8),
known AS MATERIALIZED (SELECT * FROM ({NORMALIZED_NAMES_SQL}) JOIN facility_registry USING (src_seq))
SELECT id_ubicacion, punto_destino, src_seq AS registry_seq, nombre,
       levenshtein(name, nombre_normalizado)::INTEGER AS distance
FROM unmatched JOIN known ON length(nombre_normalizado) BETWEEN length(name) - 2 AND length(name) + 2
WHERE distance <= 2 QUALIFY row_number() OVER (PARTITION BY id_ubicacion ORDER BY distance, src_seq) = 1
"""


def suggest_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest registry name within Levenshtein distance 2 for each unmatched destination."""
    return geography.near_matches(*_read_locations_and_registry(spark, data_dir))


REGISTRY_QUALITY_SQL = f"""
SELECT upper({sql.strip_whitespace("departamento")}) AS departamento, count(*) AS row_count,
       count(*) FILTER (uses > 1) AS shared_code,
       count(*) FILTER (contains(concat(nombre, departamento, provincia, distrito), '?')) AS damaged_text,
       count(*) FILTER (y IS NULL OR x IS NULL) AS no_coordinates,
       count(x + y) FILTER (abs(y) > 90 OR abs(x) > 180) AS out_of_range
FROM (SELECT *, count(cod_ue) OVER (PARTITION BY cod_ue) AS uses, {sql.parse_coordinate("norte", "DOUBLE")} AS y,
             {sql.parse_coordinate("este", "DOUBLE")} AS x FROM facility_registry)
GROUP BY 1
"""


def registry_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registry's data quality issues that affect enrichment, per department."""
    return summarize_quality_by_department(read(spark, data_dir, "facility_registry"))
