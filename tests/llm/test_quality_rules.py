"""Tests that each quality rule flags its target defect, and that policies and ablations need only the ledger."""

from escrutinio.llm.jobs import rule_verdicts
from escrutinio.llm.quality_rules import (
    RULE_BITS,
    POLICIES,
    PROSE_1,
    PROSE_2,
    RULES,
    compute_ablations,
    apply_policy,
    store_ledger,
)
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.llm.corpus import collect_by_id, create_dataframe, prose, read_sample_rows

CLEAN_TEXT = prose(200, seed=1)
WORDS = CLEAN_TEXT.split()
LINES = CLEAN_TEXT.split("\n")
# Deliberately corrupted synthetic texts, keyed by the rule that each should fail.
FAILING_TEXT_BY_RULE = {
    "too_short": " ".join(WORDS[:49]),
    "repetitive": CLEAN_TEXT + " " + CLEAN_TEXT,
    "odd_word_length": " ".join(word * 3 for word in WORDS),
    "many_symbols": CLEAN_TEXT.replace(".", ".##"),
    "repeated_lines": CLEAN_TEXT + "\nReply." * 9,
    "few_letters": CLEAN_TEXT + " " + " ".join(map(str, range(1_000, 1_060))),
    "shouting": CLEAN_TEXT.upper(),
    "stuffed_word": " cheap ".join(WORDS),
    "bullet_list": "\n".join(f" • {line}" for line in LINES),
    "teasers": "\n".join(f"{line}.. " for line in LINES),
    "too_long": prose(100_001, seed=2),
    "some_repeated_lines": CLEAN_TEXT + "\nReply." * 5,
    "few_sentences": CLEAN_TEXT.replace(".", ""),
}


def test_text_metrics_match_hand_computed_values(spark):
    text = "a b c\n \n \né #b\va b c\na b c\na b c \n<ÑU>"
    rows_by_id = collect_by_id(
        store_ledger(create_dataframe(spark, [(1, text), (2, "b c\na b c"), (3, None)]))
    )
    metrics = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_lines",
        "n_capital_words",
    )
    assert [rows_by_id[1][name] for name in metrics] == [15, 19, 3, 1, 12, 5, 1]
    assert [rows_by_id[2][name] for name in metrics] == [5, 5, 0, 0, 0, 2, 0]
    assert [rows_by_id[3][name] for name in metrics] == [0] * 7 and rows_by_id[3][
        "failures"
    ] == RULE_BITS["too_short"]


def test_policies_and_ablations_are_computed_from_stored_ledger(spark, output):
    store_ledger(
        create_dataframe(
            spark,
            enumerate([*(FAILING_TEXT_BY_RULE[rule] for rule in RULES), CLEAN_TEXT]),
        ),
        output,
    )
    ledger_df = spark.read.parquet(output)
    rows_by_id = collect_by_id(ledger_df)
    assert all(
        rows_by_id[doc_id]["failures"] & RULE_BITS[rule]
        for doc_id, rule in enumerate(RULES)
    )
    assert rows_by_id[len(RULES)]["failures"] == 0

    uppercase_df = ledger_df.filter(f"doc_id = {list(RULES).index('shouting')}")
    assert to_sorted_rows(
        apply_policy(uppercase_df, PROSE_1), "policy", "kept", "reasons"
    ) == [("prose@1", True, ())]
    assert to_sorted_rows(
        apply_policy(uppercase_df, PROSE_2), "policy", "kept", "reasons"
    ) == [("prose@2", False, ("shouting",))]

    def get_passing_ids(rules) -> set[int]:
        return {
            doc_id
            for doc_id, row in rows_by_id.items()
            if not any(row["failures"] & RULE_BITS[rule] for rule in rules)
        }

    expected = []
    for label, policy in POLICIES.items():
        for rule in RULES:
            affected_ids = get_passing_ids(policy.rules) ^ get_passing_ids(
                {*policy.rules} ^ {rule}
            )
            counts = (
                len(get_passing_ids(policy.rules)),
                len(rows_by_id) - len(get_passing_ids([rule])),
                len(affected_ids),
            )
            expected.append(
                (
                    label,
                    rule,
                    rule in policy.rules,
                    *counts,
                    sum(rows_by_id[doc_id]["n_words"] for doc_id in affected_ids),
                )
            )
    assert_rows_equal(compute_ablations(ledger_df, list(POLICIES.values())), expected)


def test_verdicts_match_sample_labels(spark, sample):
    verdicts = collect_by_id(rule_verdicts(spark, str(sample)))
    labels = [
        row
        for row in read_sample_rows(sample, "labels", "doc_id", "quality")
        if verdicts[row[0]]["n_words"] >= 50
    ]
    assert sum(
        verdicts[doc_id]["kept"] == quality for doc_id, quality in labels
    ) >= 0.99 * len(labels)
