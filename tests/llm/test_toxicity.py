import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm import plans
from rowtide.llm.levenshtein import Trie
from rowtide.llm.toxicity import (
    Lexicon,
    ToxicityModel,
    learn_lexicon,
    score_toxicity,
    train_toxicity,
)
from tests import support
from tests.llm.brute_force import edit_distance
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    labels,
    generate_text,
    stored,
)

# The insults in this file are synthetic test data.
MODEL = ToxicityModel(
    Lexicon.from_terms(["idiot", "stupid", "worthless", "loser"], innocent=["closer"])
)


def scores(*texts):
    return MODEL.assess(pa.array(texts))[0].tolist()


def make_labeled_examples(spark, toxic, clean):
    rows = list(enumerate(toxic + clean))
    return documents(spark, rows), labels(
        spark, "toxic", [(key, int(key < len(toxic))) for key, _ in rows]
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=6), st.integers(0, 3)),
    st.lists(st.text("abéz", max_size=8)),
)
def test_trie_search_matches_brute_force_edit_distance(tolerances, words):
    trie = Trie(tolerances)
    all_pairs = [
        (i, j, edit_distance(a, b))
        for i, a in enumerate(words)
        for j, b in enumerate(trie.terms)
    ]
    assert sorted(zip(*trie.search(words))) == [
        pair for pair in all_pairs if pair[2] <= trie.tolerances[pair[1]]
    ]


def test_flags_misspellings_but_not_similar_benign_words():
    assert (
        min(
            scores(
                "what an IDIOT!",
                "an idi0t",
                "so st*pid",
                "stupiid",
                "wortless",
                "w0rthles",
                "idiot—go",
            )
        )
        >= 0.5
    )
    assert max(scores("come closer", "a student of radio", "")) == 0


def test_quoted_and_reported_speech_is_not_flagged():
    baseline_score, targeted_score = scores("such an idiot", "you are an idiot")
    assert 0.5 < baseline_score < targeted_score
    quotations = [
        'the sign read "go home, you idiot." there',
        "she said “idiot”",
        "« idiot »",
        "the word 'loser'",
    ]
    assert max(scores(*quotations)) < 0.5
    assert (
        min(
            scores(
                '"hello" idiot "there"',
                "don't, idiot, it's the boys' turn",
                '"idiot" and again idiot',
            )
        )
        >= 0.5
    )
    assert scores('a "quote', "idiot", 'ends" here')[1] == baseline_score


def test_training_handles_edge_case_rows_and_ignores_duplicates(spark, odd):
    toxic = [
        (100 + n, f"{generate_text(n + 20, 9)} blorfing {generate_text(n + 40, 9)}")
        for n in range(12)
    ]
    duplicates = [(200 + n, "harmless bystander blorfing") for n in range(20)]
    clean = [(300 + n, generate_text(n + 60, 19)) for n in range(120)]
    label_rows = (
        [(key, 1) for key, _ in toxic + duplicates]
        + [(key, 0) for key, _ in clean]
        + [(1, 0), (4, None), (None, 1)]
    )
    model = train_toxicity(
        documents(spark, EDGE_CASE_ROWS + toxic + duplicates + clean),
        labels(spark, "toxic", label_rows),
    )
    assert list(model.lexicon.chances) == ["blorfing"]
    assert model.assess(pa.array(["quit blorfng"]))[0] >= 0.5
    expected = Counter(
        (key, float(model.assess(pa.array([text or ""]))[0][0]))
        for key, text in EDGE_CASE_ROWS + toxic
    )
    assert (
        collect_multiset(
            score_toxicity(documents(spark, EDGE_CASE_ROWS + toxic), model),
            "doc_id",
            "score",
        )
        == expected
    )


def test_learns_term_from_phrase_repeated_across_distinct_texts(spark):
    toxic = [f"{n} what a blorfing day" for n in range(12)]
    clean = [f"{n} what a day" for n in range(120)]
    assert list(learn_lexicon(*make_labeled_examples(spark, toxic, clean)).chances) == [
        "blorfing"
    ]


def test_duplicates_do_not_change_lexicon(spark):
    toxic = [f"{n} blorfing {n + 1}" for n in range(5)] + ["go away"]
    clean = [f"{n} day" for n in range(120)]
    baseline = learn_lexicon(
        *make_labeled_examples(spark, toxic, clean + ["on blorfing"])
    )
    with_duplicates = learn_lexicon(
        *make_labeled_examples(
            spark, toxic + ["go away"] * 6000, clean + ["on blorfing"] * 50
        )
    )
    assert (
        list(baseline.chances) == ["blorfing"]
        and with_duplicates.chances == baseline.chances
    )


def test_lexicon_retains_rare_terms_among_many_common_terms(spark):
    common_terms = [f"blorf{n}" for n in range(1100)]
    toxic = [f" {n} ".join(common_terms) for n in range(9)] + [
        f"{n} zarg" for n in range(5)
    ]
    lexicon = learn_lexicon(
        *make_labeled_examples(spark, toxic, [f"{n % 10} {n} day" for n in range(200)])
    )
    assert set(lexicon.chances) == {*common_terms, "zarg"}
    assert ToxicityModel(lexicon).assess(pa.array(["you zarg"]))[0] >= 0.5


def test_multi_pass_scores_match_single_pass(spark):
    terms = [f"blorf{suffix}" for suffix in ("ing", "ang", "ung", "ed", "er", "ers")]
    toxic = [
        f"{n} {term}" for n_extra, term in enumerate(terms) for n in range(5 + n_extra)
    ]
    examples = make_labeled_examples(
        spark, toxic, [f"{n % 10} {n} day" for n in range(300)]
    )
    single_pass = train_toxicity(*examples)
    multi_pass = train_toxicity(*examples, terms_per_pass=3)
    assert (
        multi_pass.lexicon.n_passes == 3 and multi_pass.weights == single_pass.weights
    )
    insults = ['you blorfng, he said "blorfng"', " ".join(terms), "blorfer", "blorfer"]
    docs_df = documents(
        spark, EDGE_CASE_ROWS + [(key, text) for key in (None, 20) for text in insults]
    )
    assert collect_multiset(score_toxicity(docs_df, multi_pass)) == collect_multiset(
        score_toxicity(docs_df, single_pass)
    )


@pytest.mark.parametrize(
    "options", [{}, {"spark.rowtide.broadcastKeys": "20"}], ids=["broadcast", "joined"]
)
def test_all_benign_fuzzy_matches_are_allowlisted(spark, options):
    letters = [chr(0x4E00 + n) for n in range(320)]
    clean = [
        f"{n} " + " ".join(f"blorfi{first}{last}" for last in letters)
        for first in letters
        for n in range(2)
    ]
    docs_df, labels_df = make_labeled_examples(
        spark, [f"{n} blorfing" for n in range(12)], clean
    )
    with support.settings(spark, options):
        scored_df = score_toxicity(docs_df, train_toxicity(docs_df, labels_df))
        assert collect_multiset(scored_df, "n_matches", "predicted") == {
            (1, 1): 12,
            (0, 0): len(clean),
        }


def test_empty_tables(spark, odd, nothing):
    empty_model = train_toxicity(nothing, labels(spark, "toxic", []))
    assert not collect_multiset(score_toxicity(nothing, empty_model))
    assert collect_multiset(score_toxicity(odd, empty_model), "score", "predicted") == {
        (0.0, 0): len(EDGE_CASE_ROWS)
    }


def test_held_out_recall_exceeds_threshold_for_each_class(spark, sample_folder):
    folder = sample_folder.replace("sf0.01", "sf0.1")
    true_labels = dict(stored(folder, "labels", "doc_id", "toxic"))
    scored = plans.toxicity_scores(spark, folder).collect()
    assert len(scored) == len(stored(folder, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        held_out_rows = [
            row
            for row in scored
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > min_recall
