"""Test that column pruning does not change the values an operator returns."""

import numpy as np
import pytest

from tastemill.llm import main_text, mixing, quality
from tests.llm.corpus import documents, pages, prose, with_colliding_columns


def corpus(spark):
    return with_colliding_columns(documents(spark, [prose(n) for n in range(20)]))


def mixed(spark):
    return mixing.resample_documents(
        corpus(spark), mixing.compute_sampling_rates(corpus(spark))
    )


def kept(spark):
    accept_all_model = quality.QualityModel(
        np.zeros(1 << quality.BUCKET_BITS, np.float32), 1.0
    )
    return quality.filter_by_quality(corpus(spark), accept_all_model)


def extracted(spark):
    df = pages(spark, [(n, "http://a.example/", f"<p>{prose(n)}") for n in range(5)])
    return main_text.extract_main_text(
        with_colliding_columns(df), main_text.find_site_templates(df)
    )


@pytest.mark.parametrize("operator", [mixed, kept, extracted])
def test_column_pruning_preserves_values(spark, operator):
    result_df = operator(spark)
    selected_columns = [result_df.columns[0], "text", "label", "site"]
    expected = sorted(
        tuple(row[name] for name in selected_columns) for row in result_df.collect()
    )
    assert expected and sorted(result_df.select(selected_columns).collect()) == expected
