"""Global positions without a global window, checked against brute force."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ballotlens.operators.ordering import with_position


def test_positions_match_row_number(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None, "c"]), rng.choice([None, "x", "y"]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k1 string, k2 string, v long").repartition(7)
    got = with_position(df, ["k1", "k2", "v"]).collect()
    w = Window.orderBy(F.col("k1").asc_nulls_last(), F.col("k2").asc_nulls_last(), F.col("v").asc_nulls_last())
    want = df.select(F.row_number().over(w).alias("position"), "k1", "k2", "v").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    assert sorted(r.position for r in got) == list(range(1, 501))


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert with_position(df, ["k"]).count() == 0


def test_positioned_rows_write_in_order(spark):
    import os
    import tempfile

    from ballotlens.sources.csv_io import write_csv
    from ballotlens.sources.workspace import local_path

    rng = random.Random(3)
    df = spark.createDataFrame([(rng.choice(["a", "b", "c", None]), i) for i in range(300)], "k string, v long")
    path = os.path.join(tempfile.mkdtemp(prefix="ordered-"), "out")
    write_csv(with_position(df.repartition(5), ["k", "v"]), path)
    positions = []
    for name in sorted(n for n in os.listdir(local_path(path)) if n.endswith(".csv")):
        lines = open(os.path.join(path, name)).read().splitlines()[1:]
        positions += [int(line.split(",")[0]) for line in lines]
    assert positions == list(range(1, 301))
