"""The layer jobs: raw, cleansed, curated and aggregate, each with its outputs.

Each job takes its input DataFrame and the locations it publishes to, writes
the layer as a catalog table and as CSV, and returns the written table, so
that later steps read stored rows instead of recomputing the plan.  The
standalone entry points in ``logtide.__main__`` wire these to paths.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from logtide.operators.clean import cleansed_layer, curate, raw_layer
from logtide.operators.counts import across_clients, hourly_per_device
from logtide.operators.parse import dedup_requests, parse_access_log
from logtide.operators.profiles import profile_derived_nulls, profile_null_nan
from logtide.sources.catalog import replace_table, table_row_count
from logtide.sources.csv_files import read_csv, write_csv

# Table names the published layers have always used.
RAW_TABLE = "raw_log_details"
CLEANSED_TABLE = "cleansed_log_details"
CURATED_TABLE = "curate_log_details"
PER_DEVICE_TABLE = "log_agg_per_device"
ACROSS_DEVICES_TABLE = "log_agg_across_device"


@dataclass
class LayerOutput:
    """A published layer: the table as written, its row count, and side outputs."""

    table: DataFrame
    row_count: DataFrame
    side: dict[str, DataFrame] = field(default_factory=dict)


def raw_rows(
    lines: DataFrame,
    id_col: str = "line_id",
    order_by: Sequence[str] = ("received_at", "row_id"),
) -> DataFrame:
    """Raw-layer rows from log lines: parse, keep the first line per key, clean.

    ``order_by`` decides which line of a key survives: by default the one
    received first (ties to the smaller id).  For lines read from text files,
    pass the file path, block start and row id to keep the first in file order.
    """
    keep = [c for c in order_by if c != "row_id"]
    parsed = parse_access_log(lines, id_col=id_col, keep=keep)
    return raw_layer(dedup_requests(parsed, order_by=order_by))


def store_profile(profile: DataFrame, layer_folder: str, replace: bool) -> DataFrame:
    """Writes a layer's one-row column profile beside the layer's folder and returns it as stored."""
    folder = f"{layer_folder}_profile"
    write_csv(profile, folder, replace=replace)
    return read_csv(profile.sparkSession, folder, profile.schema)


def run_raw_layer(
    lines: DataFrame,
    csv_folder: str | None,
    table: str,
    id_col: str = "line_id",
    order_by: Sequence[str] = ("received_at", "row_id"),
    single_csv: bool = False,
    replace: bool = True,
) -> LayerOutput:
    """Build the raw layer, replace ``table``, write headed CSV, count the table.

    The CSV has one file per task; ``single_csv`` joins them into one file, of
    any size, for a reader that expects it.  Side output ``profile``, stored
    beside the CSV folder: the NULL-or-NaN count per column of the layer.
    """
    written = replace_table(raw_rows(lines, id_col, order_by), table, replace)
    side = {}
    if csv_folder:
        write_csv(written, csv_folder, single_file=single_csv, replace=replace)
        side["profile"] = store_profile(profile_null_nan(written), csv_folder, replace)
    return LayerOutput(written, table_row_count(written.sparkSession, table), side)


def run_cleansed_layer(
    raw: DataFrame, csv_folder: str | None, table: str, single_csv: bool = False, replace: bool = True
) -> LayerOutput:
    """Convert raw-layer rows (text or typed), replace ``table``, write CSV, count."""
    written = replace_table(cleansed_layer(raw), table, replace)
    if csv_folder:
        write_csv(written, csv_folder, single_file=single_csv, replace=replace)
    return LayerOutput(written, table_row_count(written.sparkSession, table))


def run_curated_layer(
    cleansed: DataFrame, csv_folder: str | None, table: str, replace: bool = True
) -> LayerOutput:
    """Publish the cleansed rows without referer: CSV files in parallel, the table, its count."""
    written = replace_table(curate(cleansed), table, replace)
    if csv_folder:
        write_csv(written, csv_folder, replace=replace)
    return LayerOutput(written, table_row_count(written.sparkSession, table))


@dataclass
class AggregateOutput:
    per_device: LayerOutput
    across_devices: LayerOutput
    null_profile: DataFrame | None


def run_aggregate_layer(
    cleansed: DataFrame,
    per_device_folder: str | None,
    across_folder: str | None,
    per_device_table: str,
    across_table: str,
    replace: bool = True,
) -> AggregateOutput:
    """Hourly counts per client and across clients, each as CSV and as a table.

    Nothing is deduplicated here: repeated input rows count each time.  The
    counts across clients are summed from the per-client table just written.
    Side output, stored beside the per-client folder: the NULL profile of the
    cleansed rows with their derived columns.
    """
    spark, profile = cleansed.sparkSession, None
    per_device = replace_table(hourly_per_device(cleansed), per_device_table, replace)
    across = replace_table(across_clients(per_device), across_table, replace)
    if per_device_folder:
        write_csv(per_device, per_device_folder, replace=replace)
        profile = store_profile(profile_derived_nulls(cleansed), per_device_folder, replace)
    if across_folder:
        write_csv(across, across_folder, replace=replace)
    return AggregateOutput(
        LayerOutput(per_device, table_row_count(spark, per_device_table)),
        LayerOutput(across, table_row_count(spark, across_table)),
        profile,
    )
