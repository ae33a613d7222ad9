"""All names, addresses and numbers in these tests are synthetic."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from pitchtrace.llm.made_up_people import generate_synthetic_examples
from pitchtrace.llm.personal_data import PersonalDataModel
from pitchtrace.llm.semi_crf import OUTSIDE, Lattice, SemiCrf
from pitchtrace.llm.span_features import MAX_TOKENS, Tokens
from pitchtrace.llm.spans import redact_spans
from pitchtrace.llm.tables import read_table
from tests.compare import to_sorted_rows

TOKENS, LABELS = 5, 3
SEGMENTS = [(start, size) for size in (1, 2, 3) for start in range(TOKENS - size + 1)]
LATTICE = Lattice(
    np.zeros(len(SEGMENTS), int),
    *np.array(SEGMENTS).T,
    np.arange(len(SEGMENTS))[:, None],
)


def random_crf(seed):
    weights = np.random.default_rng(seed).normal(
        -0.5, 1, (len(SEGMENTS) + LABELS, LABELS)
    )
    weights[: len(SEGMENTS) + 1, OUTSIDE] = 0
    return SemiCrf(weights)


def enumerate_segmentations(crf, pos=0, prev_label=OUTSIDE):
    """Yield (score, entities) for every labelling of the tokens from ``pos`` onwards."""
    if pos == TOKENS:
        yield crf.transitions[prev_label, OUTSIDE], []
        return
    for score, rest in enumerate_segmentations(crf, pos + 1):
        yield crf.transitions[prev_label, OUTSIDE] + score, rest
    for (row, (start, size)), label in itertools.product(
        enumerate(SEGMENTS), range(1, LABELS)
    ):
        for score, rest in (
            enumerate_segmentations(crf, pos + size, label) if start == pos else ()
        ):
            segment_score = crf.transitions[prev_label, label] + crf.weights[row, label]
            yield segment_score + score, [(pos, pos + size, label), *rest]


@pytest.fixture(scope="module")
def corpus(spark, sample):
    return read_table(spark, sample, "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return PersonalDataModel.fit(generate_synthetic_examples(corpus))


def detect_entities(model, text):
    spans = model.spans(pa.array([text])).to_pylist()[0]
    return [(span["kind"], text[span["start"] : span["end"]]) for span in spans]


def test_decoding_finds_highest_scoring_segmentation():
    for crf in map(random_crf, range(50)):
        candidates = [candidate[1:] for candidate in crf.contenders(LATTICE)]
        assert crf.best_path(candidates) == max(enumerate_segmentations(crf))[1]


def test_gradient_matches_finite_differences_of_brute_force_loss():
    crf = random_crf(0)
    entities = {(0, 2): 1, (2, 1): 2, (4, 1): 1}
    true_path = [
        (start, start + size, label) for (start, size), label in entities.items()
    ]

    def loss(weights):
        scores, paths = zip(*enumerate_segmentations(SemiCrf(weights)), strict=True)
        return np.logaddexp.reduce(scores) - scores[paths.index(true_path)]

    rows, gradient = crf.gradient(
        LATTICE, np.array([entities.get(s, OUTSIDE) for s in SEGMENTS])
    )
    assert rows.tolist() == list(range(len(crf.weights)))
    for idx in zip(*np.nonzero(crf.weights), strict=True):
        perturbed = crf.weights.copy()
        perturbed[idx] += 1e-6
        assert gradient[idx] == pytest.approx(
            (loss(perturbed) - loss(crf.weights)) / 1e-6, abs=1e-4
        )


def test_predicts_span_boundaries_and_kinds_on_held_out_examples(model, corpus):
    examples = (
        generate_synthetic_examples(corpus, 1000, seed=1)
        .toArrow()
        .combine_chunks()
        .to_batches()[0]
    )
    spans_by_row = examples["spans"].to_pylist()
    expected = {
        (row, *span.values())
        for row, spans in enumerate(spans_by_row)
        for span in spans
    }
    predicted = {
        (row, *s[:3])
        for row, spans in model.decode(examples["text"]).items()
        for s in spans
    }
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    ("kind", "item"),
    [
        ("email", "jane.roe [at] example [dot] org"),
        ("email", "jane(at)example.org"),
        ("email", "jane [at] example.org"),
        ("phone", "(202) 555-0143"),
        ("ip", "2001:db8:85a3:1f:77b:8a2e:370:7334"),
        ("card", "378282246310005"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
        ("ssn", "078-05-1120"),
        ("name", "Dr. Élise Roe"),
        ("address", "42 Example Street"),
    ],
)
def test_model_detects_entities_missed_by_regexes(model, kind, item):
    assert detect_entities(model, f"Naïve people write down {item}, as we know.") == [
        (kind, item)
    ]


def test_model_learns_names_without_known_titles(spark):
    first_names = ["Ann", "Bob", "Cleo", "Dan", "Eve", "Finn", "Gus", "Hal"]
    examples = []
    for name in (
        f"{first} {last}son" for first, last in itertools.product(first_names, repeat=2)
    ):
        examples += [
            (f"Dear {name}, thank you", [("name", 5, 5 + len(name))]),
            (f"we met Miss {name} today", [("name", 7, 12 + len(name))]),
            ("The train to New York was late", []),
        ]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    name_model = PersonalDataModel.fit(spark.createDataFrame(examples, schema))
    assert detect_entities(name_model, "Dear Jane Roe, welcome") == [
        ("name", "Jane Roe")
    ]
    assert detect_entities(name_model, "they met Miss Jane Roe there") == [
        ("name", "Miss Jane Roe")
    ]


def test_lattice_contains_every_span_up_to_max_tokens():
    [lattice] = Tokens(pa.array(["plain words , " * 10])).lattices()
    sizes = range(1, MAX_TOKENS + 1)
    expected = [
        (start, size) for start in range(30) for size in sizes if start + size <= 30
    ]
    assert list(zip(lattice.start, lattice.length, strict=True)) == expected


@pytest.mark.parametrize("noise", [0, 0.5])
def test_score_bound_pruning_preserves_all_viable_candidates(
    model, corpus, monkeypatch, noise
):
    monkeypatch.setattr("pitchtrace.llm.span_features._STARTS_AT_ONCE", 500)
    weights = model.crf.weights.copy()
    weights[:, 1:] += np.random.default_rng(0).normal(0, noise, weights[:, 1:].shape)
    texts = [
        row.text for row in generate_synthetic_examples(corpus, 500, seed=2).collect()
    ]
    crf = SemiCrf(weights)
    tokens = Tokens(pa.array([*texts, None, "", "\n".join(texts), "x"]))

    def get_candidates(lattices):
        return [
            candidate for lattice in lattices for candidate in crf.contenders(lattice)
        ]

    assert (
        get_candidates(tokens.lattices(crf)) == get_candidates(tokens.lattices()) != []
    )


def test_false_positive_rate_is_low_on_hard_negatives_and_corpus(model, corpus):
    non_pii_text = "We met at noon on 2024-03-15, paid $1,299.00 for version 3.10.2 and read page 412."
    assert (
        detect_entities(model, f"{non_pii_text} Order 4111111111111112 came at 10:30.")
        == []
    )
    tagged_df = model.tag(corpus)
    assert (
        tagged_df.filter("exists(spans, span -> NOT span.base)").count()
        <= corpus.count() / 200
    )


def test_dotted_names_are_not_detected_as_emails(model):
    assert (
        detect_entities(
            model, "See www.example.com or call sys.float_info.max and look at it. So"
        )
        == []
    )


def test_very_long_runs_take_linear_time(model):
    text = f"{'a' * 10**6} {'1' * 10**6} {'1.' * 20_000}x a@b.c"
    assert ("email", "a@b.c") in detect_entities(model, text)


def test_spans_can_be_redacted(model, documents):
    tagged_df = model.tag(documents("é a@b.example or (202) 555-0143 now", "", None))
    assert to_sorted_rows(tagged_df.select("doc_id", redact_spans())) == [
        (0, "é [EMAIL] or [PHONE] now"),
        (1, ""),
        (2, None),
    ]
