"""File readers: the labelled keyword TSV and the JSON mood map, on small files written here."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from cinetaste.operators.details import latest_documents, normalize_details
from cinetaste.sources.catalog import read_table
from cinetaste.sources.files import read_labeled_keywords, read_mood_map
from compare import data_dir


def test_labeled_keywords_tsv(spark):
    folder = tempfile.mkdtemp(prefix="labels-")
    path = os.path.join(folder, "labels.tsv")
    # Made-up labels with uneven spacing and an empty mood list.
    with open(path, "w") as f:
        f.write("keyword_id\tkeyword_name\tassigned_moods\tassignment_type\tconfidence\n")
        f.write("1\tgrief\tSad, Afraid\tmulti\thigh\n2\tparty\tHappy\tsingle\tlow\n3\tmisc\t\tnone\t\n")
    rows = {r.keyword_id: r for r in read_labeled_keywords(spark, path).collect()}
    assert rows[1].assigned_moods == "Sad, Afraid" and rows[2].assignment_type == "single"
    assert rows[3].assigned_moods is None and rows[1].movie_count is None


def test_labeled_keywords_tsv_missing_column(spark):
    folder = tempfile.mkdtemp(prefix="labels-")
    path = os.path.join(folder, "labels.tsv")
    with open(path, "w") as f:
        f.write("keyword_id\tkeyword_name\tassignment_type\n1\tgrief\tsingle\n")
    with pytest.raises(ValueError, match="assigned_moods"):
        read_labeled_keywords(spark, path)


def test_mood_map_keeps_empty_rules(spark):
    folder = tempfile.mkdtemp(prefix="moods-")
    path = os.path.join(folder, "map.json")
    with open(path, "w") as f:
        json.dump({"Comedy": {"happy": 0.8, "surprised": 0.2}, "Documentary": {}}, f, indent=2)
    rows = {r.name: r.moods for r in read_mood_map(spark, path).collect()}
    assert rows == {"Comedy": {"happy": 0.8, "surprised": 0.2}, "Documentary": {}}


def test_a_missing_column_is_an_error(spark, tmp_path):
    spark.createDataFrame([("FR",)], "code string").write.parquet(str(tmp_path / "locales.parquet"))
    with pytest.raises(ValueError, match="english_name, kind"):
        read_table(spark, str(tmp_path), "locales")


def test_detail_documents_read_from_json(spark, tmp_path):
    docs = read_table(spark, data_dir("sf0.001"), "film_details")
    docs.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(str(tmp_path / "film_details.json"))
    again = read_table(spark, str(tmp_path), "film_details", fmt="json")
    assert again.schema == docs.schema
    rows = [normalize_details(latest_documents(d), "fetched_at") for d in (docs, again)]
    assert rows[0].exceptAll(rows[1]).isEmpty() and rows[0].count() == rows[1].count() > 0
