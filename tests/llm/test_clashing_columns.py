"""Test that operators preserve all pass-through columns, even those with conflicting names."""

import pytest

from snapfleet.llm.decontamination import drop_contaminated
from snapfleet.llm.jaccard_join import drop_near_duplicates
from snapfleet.llm.secret_scan import redact_secrets
from snapfleet.llm.substring_dedup import remove_repeats
from tests.helpers import collect_rows
from tests.llm.corpora import table


def decontaminated(docs):
    benchmark_df = table(
        docs.sparkSession, [(1, "a made-up test item")], "item_id bigint, text string"
    )
    return drop_contaminated(docs, benchmark_df)


@pytest.mark.parametrize(
    "operator", [redact_secrets, decontaminated, drop_near_duplicates, remove_repeats]
)
def test_preserves_passthrough_columns(spark, operator):
    docs = table(spark, [(1, "a harmless text")]).drop("removed", "kept")
    assert collect_rows(operator(docs).drop("removed", "kept")) == collect_rows(docs)
