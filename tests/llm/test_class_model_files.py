"""Tests that a saved and reloaded class model produces the same scores as the fitted model."""

import pytest
from pyspark.sql import functions as F

from estate_analytics.llm.class_model import fit_and_score, score_documents
from estate_analytics.llm.class_model_files import load_model, save_model
from estate_analytics.llm.exchange import ClusteringConfig
from tests.helpers import assert_same_rows, make_df, collect_rows

TEXTS = ["the cat sat", "The dog sat on the cat", "é 🏠 é", "", None, "the dog ran"]


def test_save_overwrites_model_and_preserves_scores(spark, tmp_path):
    documents_df = make_df(spark, enumerate(TEXTS), "doc_id long, text string")
    config = ClusteringConfig(classes=5, passes=1, min_count=2)
    for is_training in (F.col("doc_id") < 5, F.lit(False)):
        model, scores_df = fit_and_score(documents_df, is_training, config)
        save_model(model, tmp_path)
        loaded = load_model(spark, tmp_path)
        assert loaded.pairs.tolist() == model.pairs.tolist()
        assert loaded.members.tolist() == model.members.tolist()
        assert_same_rows(
            collect_rows(score_documents(documents_df, loaded)), collect_rows(scores_df)
        )


def test_load_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_model(spark, tmp_path)
