"""Tests for image decoding, resizing, packing and embedding."""

from datetime import datetime

import numpy as np
import pytest
from tests.support.pictures import (
    reference_lanczos,
    encode_png,
    encode_raw_png,
    make_solid_png,
)
from tests.support.tables import write_files, append_rows, assert_rows
from tillroll.plans.photos.inspection import image_decode_rgb
from tillroll.plans.photos.packing import (
    article_image_catalog,
    pack_images,
    resize_and_pack_images,
)
from tillroll.plans.photos.resizing import image_resize_pixels, resize_image_set
from tillroll.sources.storage import MissingInputError
from tillroll.sources.tables import Inputs

NOISE_IMAGE = np.random.default_rng(0).integers(0, 256, (45, 83, 3), dtype=np.uint8)


def test_png_formats_decode_to_correct_rgb(spark, tmp_path):
    cases = {
        "1-bit grey": (encode_raw_png([b"\x80"], 1, 1, 0), (1, 255, 255, 255)),
        "16-bit grey": (encode_raw_png([b"\xc8\x05"], 1, 16, 0), (1, 200, 200, 200)),
        "grey with alpha": (make_solid_png(90, 7), (4, 90, 90, 90)),
        "16-bit grey with alpha": (
            encode_raw_png([b"\xc8\x05\x10\x20"], 1, 16, 4),
            (4, 200, 200, 200),
        ),
        "16-bit colour": (
            encode_raw_png([b"\xc8\xc8\x1e\x1e\x28\x28"], 1, 16, 2),
            (3, 200, 30, 40),
        ),
        "palette": (
            encode_raw_png([b"\0"], 1, 8, 3, palette=b"\xc8\x1e\x28"),
            (3, 200, 30, 40),
        ),
        "signature only": (make_solid_png(0)[:8], (None,) * 4),
    }
    write_files(
        tmp_path / "article_images",
        {name: content for name, (content, _) in cases.items()},
    )
    actual = {
        row["file_path"]: row[4:]
        for row in image_decode_rgb(spark, str(tmp_path)).collect()
    }
    assert actual == {name: expected for name, (_, expected) in cases.items()}


def test_image_jobs_raise_on_missing_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="article_images"):
        pack_images(spark, str(tmp_path))
    write_files(tmp_path / "article_images", {"notes.txt": b"x"})
    with pytest.raises(MissingInputError, match="no file ending in .jpg"):
        resize_image_set(spark, str(tmp_path))


def test_pack_images_accepts_custom_directory(spark, tmp_path):
    custom_dir = write_files(tmp_path / "images_resized", {"7.jpg": b"x"})
    assert_rows(
        pack_images(spark, Inputs(str(tmp_path), {"article_images": custom_dir})),
        [("7", b"x")],
    )


def test_catalog_stores_first_non_empty_image_per_article(spark, tmp_path):
    images = {
        "a/0000000001.jpg": b"",
        "b/0000000001.jpg": b"bb",
        "c/0000000001.jpg": b"c",
    }
    write_files(tmp_path / "article_images", images)
    data_dir = append_rows(
        tmp_path,
        fashion_articles=[(1,), (2,)],
        fashion_transactions=[(None, None, 1), (None, None, 2)],
    )
    article_image_catalog(spark, data_dir, data_dir)
    stored_df = spark.read.parquet(f"{data_dir}/article_image_catalog").select(
        "article_id", "n_photos", "content"
    )
    assert_rows(stored_df, [(1, 2, b"bb"), (2, 0, None)])


def test_pixels_are_stored_in_row_major_rgb_order(spark, tmp_path):
    path = "long/" * 60 + "n.jpg"
    input_dir = append_rows(
        tmp_path, article_images=[(path, datetime(2024, 1, 1), encode_png(NOISE_IMAGE))]
    )
    *metadata, diagonal = image_resize_pixels(spark, input_dir, str(tmp_path)).first()
    expected = reference_lanczos(NOISE_IMAGE, 224)
    stored_pixels = np.frombuffer(
        spark.read.parquet(f"{tmp_path}/image_pixels").first()["pixels"], np.uint8
    )
    assert metadata == [path, 45, 83, 150528]
    assert np.abs(stored_pixels - expected.ravel()).max() <= 1
    assert diagonal == pytest.approx(
        [expected[i, i] @ [0.299, 0.587, 0.114] for i in range(224)], abs=1
    )
