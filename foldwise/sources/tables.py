"""Readers for the raw input tables, each with its declared schema.

Reading with a declared schema (instead of trusting whatever the files carry)
means a file with a drifted column type fails loudly at read time.  Column
selection and filters applied later are pushed into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SPAM_WORD_COLUMNS = [f"word_freq_{i:02d}" for i in range(48)]
SPAM_CHAR_COLUMNS = [f"char_freq_{i}" for i in range(6)]
SPAM_CAPITAL_COLUMNS = ["capital_run_avg", "capital_run_max", "capital_run_total"]
# Every candidate feature of the spam table, in table order.
SPAM_FEATURES = SPAM_WORD_COLUMNS + SPAM_CHAR_COLUMNS + SPAM_CAPITAL_COLUMNS

# The ten numeric wildfire inputs, in table order, and the regression target.
FIRE_FEATURES = [
    "grid_x", "grid_y", "fine_fuel_code", "duff_code", "drought_code",
    "spread_index", "temp_c", "humidity_pct", "wind_kmh", "rain_mm",
]
FIRE_LABEL = "burned_ha"

# The five airfoil inputs, in table order, and the regression target.
AIRFOIL_FEATURES = ["frequency_hz", "attack_deg", "chord_m", "velocity_ms", "thickness_m"]
AIRFOIL_LABEL = "sound_level_db"


def _spam_schema() -> T.StructType:
    fields = [T.StructField("msg_id", T.LongType())]
    fields += [T.StructField(c, T.DoubleType()) for c in SPAM_WORD_COLUMNS + SPAM_CHAR_COLUMNS]
    fields += [
        T.StructField("capital_run_avg", T.DoubleType()),
        T.StructField("capital_run_max", T.LongType()),
        T.StructField("capital_run_total", T.LongType()),
        T.StructField("is_spam", T.IntegerType()),
    ]
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "digit_scans": T.StructType([
        T.StructField("scan_id", T.LongType()),
        T.StructField("writer_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("digit", T.DoubleType()),
        T.StructField("pixels", T.ArrayType(T.DoubleType())),
        T.StructField("scanned_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "spam_features": _spam_schema(),
    "fire_events": T.StructType([
        T.StructField("fire_id", T.LongType()),
        T.StructField("grid_x", T.IntegerType()),
        T.StructField("grid_y", T.IntegerType()),
        T.StructField("month", T.StringType()),
        T.StructField("weekday", T.StringType()),
        T.StructField("fine_fuel_code", T.DoubleType()),
        T.StructField("duff_code", T.DoubleType()),
        T.StructField("drought_code", T.DoubleType()),
        T.StructField("spread_index", T.DoubleType()),
        T.StructField("temp_c", T.DoubleType()),
        T.StructField("humidity_pct", T.IntegerType()),
        T.StructField("wind_kmh", T.DoubleType()),
        T.StructField("rain_mm", T.DoubleType()),
        T.StructField("burned_ha", T.DoubleType()),
        T.StructField("reported_at", T.TimestampType()),
    ]),
    "airfoil_tests": T.StructType([
        T.StructField("test_id", T.LongType()),
        T.StructField("frequency_hz", T.IntegerType()),
        T.StructField("attack_deg", T.DoubleType()),
        T.StructField("chord_m", T.DoubleType()),
        T.StructField("velocity_ms", T.DoubleType()),
        T.StructField("thickness_m", T.DoubleType()),
        T.StructField("sound_level_db", T.DoubleType()),
    ]),
    "loss_log": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("data_set", T.StringType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("param_id", T.IntegerType()),
        T.StructField("fold_id", T.IntegerType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("set_name", T.StringType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]),
    "model_scores": T.StructType([
        T.StructField("score_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("data_set", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("fold_id", T.IntegerType()),
        T.StructField("example_id", T.LongType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("scores", T.ArrayType(T.DoubleType())),
        T.StructField("scored_at", T.TimestampType()),
    ]),
    "param_settings": T.StructType([
        T.StructField("param_id", T.IntegerType()),
        T.StructField("family", T.StringType()),
        T.StructField("n_neighbors", T.IntegerType()),
        T.StructField("weights", T.StringType()),
        T.StructField("opt_name", T.StringType()),
        T.StructField("lr", T.DoubleType()),
        T.StructField("momentum", T.DoubleType()),
        T.StructField("beta1", T.DoubleType()),
        T.StructField("beta2", T.DoubleType()),
        T.StructField("hidden_layers", T.IntegerType()),
        T.StructField("max_epochs", T.IntegerType()),
        T.StructField("batch_size", T.IntegerType()),
    ]),
}

RAW_TABLES = list(SCHEMAS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))
