"""Writers for labelled points: text listings, sorted tables and per-iteration snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointfold.functions.vectors import constant_array, format_vector
from pointfold.model import Model
from pointfold.operators.layout import salted_sort
from pointfold.operators.numbering import with_row_number
from pointfold.sources.numbered import NumberedTable
from pointfold.sources.tables import overwrite_table


def format_listing_line(model: Model) -> Column:
    """A labelled point as text: ``Centroid [center=[1.500000, 2.000000]] / [1.250000, 0.333333]``."""
    if model.k == 0:
        return F.lit(None).cast("string")
    formatted_centres = [
        ", ".join(f"{value + 0.0:.6f}" for value in centre) for centre in model.centres
    ]
    centre_index = F.array_position(
        constant_array(model.ids, "bigint"), F.col("cluster_id")
    ).cast("int")
    centre = F.element_at(
        F.split(F.lit(";".join(formatted_centres)), ";"), centre_index
    )
    point = format_vector(F.col("features"), model.dim)
    return F.concat(F.lit("Centroid [center=["), centre, F.lit("]] / "), point)


def write_listing(
    labelled: DataFrame,
    model: Model,
    sort_key: str,
    base_dir: str,
    name: str = "listing",
) -> None:
    """Write one text line per point, sorted by cluster and then ``sort_key`` across files in name order."""
    sorted_df = salted_sort(
        labelled.select("cluster_id", sort_key, "features"), ["cluster_id", sort_key]
    )
    sorted_df.select(format_listing_line(model)).write.mode("overwrite").text(
        f"{base_dir}/{name}"
    )


def write_in_cluster_order(
    labelled: DataFrame, sort_key: str, base_dir: str, name: str = "ordered"
) -> DataFrame:
    """Add ``row_no``, ordered by cluster and then ``sort_key``, and write files whose names sort in that order."""
    numbered = with_row_number(labelled, ["cluster_id", sort_key])
    return overwrite_table(numbered.select("row_no", *labelled.columns), base_dir, name)


def snapshots(
    spark: SparkSession, base_dir: str, id_col: str = "point_id"
) -> NumberedTable:
    """Return the ``<base_dir>/snapshots`` table of each point's cluster and updated centroid per ``iteration``."""
    schema = f"{id_col} bigint, features array<double>, cluster_id bigint, center array<double>"
    return NumberedTable(spark, f"{base_dir}/snapshots", "iteration", schema)
