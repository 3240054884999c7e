"""Tests that work shared across images is not recomputed for each image."""

import tracemalloc

import numpy as np
from pyspark import TaskContext

from tests.support.pictures import make_solid_png
from tillroll.sources.pictures import map_pictures
from tillroll.sources.storage import create_small_df


def test_codegen_is_disabled_only_for_decoding_tasks(spark):
    conf_key = "spark.sql.codegen.factoryMode"
    files_df = create_small_df(
        spark, [("1.jpg", make_solid_png(0))], "file_path string, content binary"
    )
    modes_df = map_pictures(
        files_df,
        lambda _: (TaskContext.get().getLocalProperty(conf_key),),
        "mode string",
    )
    assert modes_df.first()["mode"] == "NO_CODEGEN"
    assert spark.sparkContext.getLocalProperty(conf_key) is None
