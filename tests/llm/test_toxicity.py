"""Tests for lexicon matching and learning. All insults and obfuscations are synthetic."""

import random

import pytest

from cartweave.llm.kernels.folding import TextNormalizer
from cartweave.llm.toxicity import Lexicon, learn_lexicon
from tests.llm.corpus import documents, edge_case_rows, random_text
from tests.support.results import frame, rows

LEXICON = Lexicon(
    {"loser": 1.0, "idio*": 0.8, "trash": 0.5, "shut up": 0.4}, threshold=0.01
)
LABELS_SCHEMA = "doc_id long, toxic int"


def assess_texts(spark, lexicon, records, field):
    return rows(documents(spark, records).select("doc_id", lexicon.assess()[field]))


def test_matches_obfuscated_terms_and_skips_exceptions(spark):
    expected_counts = {
        "what a LOSER!!": 1,
        "l0s3r, 1oser and lo$er": 3,
        "lоser ｌｏｓｅｒ lo​ser lösér": 4,
        "id!ot and 1d10ts": 2,
        "trash$$$ tr@sh": 2,
        "shut\n up": 1,
        "idio, closer to the trashy losers": 0,
        "the trash can is idiot-proof": 0,
        "trash in the tr4sh can": 1,
    }
    actual = assess_texts(spark, LEXICON, enumerate(expected_counts), "n_matches")
    assert dict(zip(expected_counts, (count for _, count in actual))) == expected_counts


def test_automaton_matches_brute_force_search(spark):
    weights = {**LEXICON.weights, "los*": 1.0, "shut": 0.4, "up trash": 0.1}
    lexicon = Lexicon(weights, ["trash can", "up idiot"], threshold=0.01)
    tokenize = TextNormalizer().words

    def assess_brute_force(text):
        tokens = tokenize(text)
        exempt_positions = set()
        matches = []
        for i in range(len(tokens)):
            for phrase in map(tokenize, lexicon.exceptions):
                if tokens[i : i + len(phrase)] == phrase:
                    exempt_positions.update(range(i, i + len(phrase)))
            prefix_terms = [
                t
                for t in weights
                if t[-1] == "*" and tokens[i][:-1].startswith(tokenize(t)[0])
            ]
            exact_terms = [
                t
                for t in weights
                if t[-1] != "*" and tokens[i : i + len(tokenize(t))] == tokenize(t)
            ]
            if i not in exempt_positions and prefix_terms + exact_terms:
                matches.append(
                    max((weights[term], term) for term in prefix_terms + exact_terms)
                )
        density = sum(weight for weight, _ in matches) / (len(tokens) + 50)
        scores = pytest.approx(density / (density + 0.01)), pytest.approx(density)
        return (
            *scores,
            len(matches),
            [term for _, term in sorted(set(matches), reverse=True)],
        )

    vocabulary = (
        "L0SER losers los idiot idio 1diots! trash tr4sh, can shut up fine".split()
    )
    texts = [
        " ".join(random.Random(n).choices(vocabulary, k=n % 40)) for n in range(200)
    ]
    actual = rows(documents(spark, enumerate(texts)).select("doc_id", lexicon.assess()))
    assert [tuple(row) for _, row in actual] == [
        assess_brute_force(text) for text in texts
    ]


def test_weights_are_normalized_by_text_length(spark):
    texts = ["loser " + "fine " * 49, "loser trash " + "fine " * 548]
    scores = assess_texts(spark, LEXICON, enumerate(texts), "score")
    assert scores == [(0, 0.5), (1, pytest.approx(0.2))]


def test_edge_cases_score_zero_and_long_text_is_not_truncated(spark):
    scores = assess_texts(
        spark,
        LEXICON,
        [*edge_case_rows(), (1000, random_text(0, 300_000) + " loser")],
        "score",
    )
    assert [score > 0 for _, score in scores] == [False] * len(edge_case_rows()) + [
        True
    ]
    assert assess_texts(spark, LEXICON, [], "score") == []


def test_invalid_utf8_bytes_are_word_separators(spark):
    # The input is intentionally invalid UTF-8.
    docs_df = frame(spark, [(b"\xffloser\xc3",)], "text binary").selectExpr(
        "string(text) AS text"
    )
    assert rows(docs_df.select(LEXICON.assess()["n_matches"])) == [(1,)]


def test_learned_lexicon_flags_held_out_insults_without_false_positives(spark):
    insults = ["grobnik", "grobniks", "snarfle", "zutch", "quabber"]

    def make_text(n):
        return " ".join(
            [
                random_text(n, 80),
                *(insults[(n + m) % 5] for m in range(3) if n % 4 == 0),
            ]
        )

    duplicates = [(n, f"{make_text(0)} teapot") for n in range(300, 308)]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (n, 1) for n, _ in duplicates
    ]
    labels += [(900, 0), (903, 0), (906, 0), (None, 1), (905, None)]
    docs_df = documents(
        spark, [(n, make_text(n)) for n in range(200)] + duplicates + edge_case_rows()
    )
    lexicon = learn_lexicon(docs_df, frame(spark, labels, LABELS_SCHEMA))
    held_out = [(n, f"{make_text(n)} teapot") for n in range(1000, 1100)]
    flagged_ids = [
        n
        for n, score in assess_texts(spark, lexicon, held_out, "score")
        if score >= 0.5
    ]
    assert flagged_ids == list(range(1000, 1100, 4))


def fit_lexicon(spark, toxic_texts):
    texts = [*toxic_texts, *(random_text(n, 80) for n in range(10))]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    return learn_lexicon(
        documents(spark, enumerate(texts)), frame(spark, labels, LABELS_SCHEMA)
    )


def test_rare_insult_is_not_displaced_by_higher_weight_co_occurring_terms(spark):
    long_text = " ".join(f"rant{n}" for n in range(25_000))
    rare_insult_texts = [f"{random_text(n, 80)} zutch" for n in range(3)]
    lexicon = fit_lexicon(
        spark, [f"{long_text} ending{n}" for n in range(6)] + rare_insult_texts
    )
    assert assess_texts(spark, lexicon, [(1, "you zutch")], "terms") == [(1, ["zutch"])]
    assert len(lexicon.weights) == 4


def test_terms_are_not_learned_from_duplicates_or_exception_phrases(spark):
    texts = [f"{random_text(n, 80)} zutch trash can" for n in range(3)]
    assert list(fit_lexicon(spark, texts + ["zutch teapot"] * 20).weights) == ["zutch"]


def test_empty_training_set_yields_zero_scores(spark):
    lexicon = learn_lexicon(
        documents(spark, []), frame(spark, [], LABELS_SCHEMA), exceptions=()
    )
    assert assess_texts(spark, lexicon, [(1, "loser"), (2, None)], "score") == [
        (1, 0),
        (2, 0),
    ]
