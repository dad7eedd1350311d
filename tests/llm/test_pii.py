"""Test PII patterns against reference regexes, and the tagger against brute-force enumeration and held-out texts.

All names, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from hazardloom.llm.crf import PackedSequences, Span, compute_marginals, viterbi
from hazardloom.llm.pii import (
    find_personal_data,
    fit_pii_tagger,
    find_pattern_spans,
    redact_personal_data,
    starter_tagger,
)
from hazardloom.llm.pii_examples import generate_training_sentences
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_row_counts, documents, prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return {
        "email": True,
        "card": 13 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_pattern_spans_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"..@@  -+()aZ_é0159",
        "255",
        "256",
        "0001",
        "4111",
        "1111",
        "1.2.3",
        "x@y.z",
        "4111111111111111",
        "+1 ",
    ]
    for text in (
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(5000)
    ):
        matches = [
            (kind, match)
            for kind, pattern in PATTERNS.items()
            for match in re.finditer(pattern, text)
        ]
        assert find_pattern_spans(text) == [
            (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
        ]


def test_scans_long_character_runs_in_linear_time():
    assert (
        find_pattern_spans(
            "a" * 500_000 + " " + "7" * 500_000 + " " + "9" * 5000 + ".1.1.1"
        )
        == []
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    sequences = [[0], [1, 2, 3, 4], [5, 6]]
    scores = rng.normal(size=(7, 3))
    transitions = rng.normal(size=(3, 3))
    best_labels = []
    marginals = np.zeros((7, 3))
    transition_counts = np.zeros((3, 3))
    for rows in sequences:
        paths = list(product(range(3), repeat=len(rows)))
        weights = np.exp(
            [
                scores[rows, path].sum()
                + sum(transitions[label_pair] for label_pair in pairwise((0, *path, 0)))
                for path in paths
            ]
        )
        best_labels += paths[weights.argmax()]
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[rows, path] += probability
            np.add.at(transition_counts, ((0, *path), (*path, 0)), probability)
    batch = PackedSequences.of(np.array([0, 2, 3, 4, 5, 9, 10]))
    for lane_tokens in (1, 3, 128):
        assert [
            label
            for rows in sequences
            for label in viterbi(scores[rows], transitions, lane_tokens)
        ] == best_labels
    assert all(
        map(
            np.allclose,
            compute_marginals(scores, transitions, batch),
            (marginals, transition_counts),
        )
    )


def test_viterbi_is_exact_when_dependencies_span_many_lanes():
    scores = np.zeros((1000, 3))
    sticky_transitions = np.where(np.eye(3), 0, -5.0)
    scores[2, 1], scores[990, 1], scores[995:, 0] = 8, 8, 9
    labels = viterbi(scores, sticky_transitions, lane_tokens=16)
    assert (
        set(labels[2:991]) == {1}
        and labels.tolist()
        == viterbi(scores, sticky_transitions, lane_tokens=2000).tolist()
    )


# Spans are annotated as [kind|text]. Handwritten, so independent of the generator of the tagger's training data.
HANDWRITTEN_EXAMPLES = """
db_host=localhost user=admin password=[secret|hunter2]
I keep forgetting that my password is [secret|Tr0ub4dor&3]
If you get lost, call me on [phone|020 7946 0958] and I will pick you up.
[name|John Smith] lives in Boston and commutes by train.
Herr [name|Max Müller], [address|Hauptstraße 12]
Send the token [secret|9fK2mQ7xLp04ZrT8vBn3Yc6WdHs1GjA5eUo7RiXw] with every request.
Thanks again for your help. Kind regards, [name|Priya Natarajan]
The parcel went to [address|221 Baker Street] by mistake.
Reach the night desk at [phone|415-555-0132], or write to [email|desk@example.org].
Her SSN, [id_number|078-05-1120], was printed on the card.
Please wire the rent to [account|DE89 3704 0044 0532 0130 00] by Friday.
"We were lucky," [name|Maria Gonzalez] said on Tuesday.
The keys are with [name|Tom] until the end of May.
Mobile: [phone|07700 900123]
export API_KEY=[secret|c81e728d9d4c2f636f067f89cc14862c]
Ask Prof. [name|Okafor] whether the lab is open.
The New York Times reported a rise of 12.5% between 2019 and 2021.
A strong password is long, and the key to a good one is length.
Version 3.11.4 fixes 27 bugs; see page 148 of the Release Notes.
The train leaves King's Cross at 09:45 and costs $120.50.
The United Nations said that 1,200,000 people had been reached.
"""

# Harder cases: names in running text and passwords containing special characters.
PROSE_EXAMPLES = """
The invoice was approved by [name|Helena Brandt] last Monday.
Ring [phone|0161 496 0754] after six if nobody opens the door.
Our new office is at [address|48 Harbour Lane], behind the station.
smtp_password: [secret|wint3r-Lamp!92]
According to [name|Kwame Mensah], the bridge will reopen in spring.
Refunds go to IBAN [account|GB29 NWBK 6016 1331 9268 19] within ten days.
The applicant gave [id_number|219-09-9999] as a social security number.
Dear Ms. [name|Lindqvist], your appointment has been moved.
curl -H "Authorization: Bearer [secret|Zk81hQp0Lm4Tt7WcX2bN9sVd3RyU6eAj]" the endpoint
Fax the signed form to [phone|(303) 555-0188] before noon.
My neighbour [name|Oliver Whitfield] keeps bees on the roof.
Bitte senden Sie das Paket an [name|Jonas Keller], [address|Lindenweg 7].
Write to [email|m.rossi at example dot net] for a copy.
The wifi passphrase is [secret|blue7Kettle#north] and changes monthly.
Appelez le [phone|01 99 00 12 34] pour confirmer.
They moved to [address|1600 Maple Avenue] when the twins were born.
Passport number [id_number|X4820917] expires in June.
Signed, [name|Aiko Tanaka]
client_secret = "[secret|7d1e5b90aa3c44f2b86e0c19d4f7a253]"
Yesterday [name|Fatima Haddad] and [name|Luis Ortega] presented the budget.
Text [phone|212.555.0176] when you land.
The lease names [name|Samuel O'Neill] as the only tenant.
The Pacific Ocean covers about 165,250,000 square kilometres.
Chapter 12 of the User Guide explains how to reset a password.
The meeting on 2021-03-15 ran from 14:00 to 15:30 in Room 204.
Sales at General Motors fell by 3.2% in the third quarter.
Each token is mapped to one of 50,257 integers.
Preheat the oven to 180 degrees and bake for 25-30 minutes.
The Supreme Court will hear the case in October.
Commit 4f2a9c1 reverts the change to the parser.
Flight 447 leaves from Gate 23 at 07:10.
The secret of good bread is a slow rise.
"""

# Held-out set: do not use these to choose the tagger's training examples or features.
HELD_OUT_EXAMPLES = """
Photographs by [name|Ingrid Solberg] will hang in the foyer until May.
We owe the idea to [name|Mateo Vidal], who first tried it in winter.
Out of hours, please telephone [phone|01632 960481] and leave a message.
Deliveries should go to [address|9 Orchard Close] and not to the shop.
DB_PASSWORD=[secret|m4ple$yrup77]
The admin password: [secret|Gr33n!Door]
Her brother [name|Daniel Achterberg] flew in for the wedding.
"It was never in doubt," [name|Noor Rahman] told reporters.
Pay into account [account|NL91 ABNA 0417 1643 00] and quote the order.
The form lists SSN [id_number|457-55-5462] beside the date of birth.
Thank you, Dr. [name|Vasquez], for the quick reply.
token: [secret|e3b7a1c90f5d42668a0b7c1d9e2f3a4b5c6d7e8f]
You can reach the landlord on [phone|(617) 555-0109] most evenings.
The prize went to [name|Chloe Martineau] for her second novel.
She grew up at [address|305 Willow Creek Road] with three cousins.
Best wishes, [name|Henrik Dahl]
Send your CV to [email|jobs.team@example.com] before the deadline.
His driving licence, [id_number|D5829104], was found on the bus.
Tel. [phone|030/1234567]
[name|Amara Nwosu] joined the board in 2018.
Log in with the password [secret|sunny4days] and change it at once.
Frau [name|Petra Vogel] wohnt seit Jahren in der [address|Gartenstraße 4].
The report was published by Oxford University Press in 1998.
The software is maintained by Red Hat and a few volunteers.
Mount Everest is 8,849 metres high.
Forgot your password? Use the link below to get a new one.
The patient was given 250 mg twice a day for 14 days.
Order 66120483 has left our warehouse.
The European Commission said it would appeal.
Set max_tokens=4096 and temperature=0.7 in the settings.
Call options rose 15% on Wall Street.
The key signature of the piece is D minor.
"""


def precision_and_recall(annotated_lines):
    """Return the starter tagger's precision and recall, requiring an exact match on span kind and text."""
    n_correct = n_predicted = n_expected = 0
    for line in annotated_lines.strip().splitlines():
        expected, text = set(re.findall(r"\[(\w+)\|(.*?)]", line)), re.sub(
            r"\[\w+\|(.*?)]", r"\1", line
        )
        predicted = {
            (kind, text[start:end])
            for kind, start, end in starter_tagger().tag(pa.array([text]))[0]
        }
        n_correct = n_correct + len(predicted & expected)
        n_predicted = n_predicted + len(predicted)
        n_expected = n_expected + len(expected)
    return n_correct / n_predicted, n_correct / n_expected


def test_precision_and_recall_on_handwritten_examples():
    precision, recall = precision_and_recall(HANDWRITTEN_EXAMPLES)
    assert precision >= 0.85 and recall >= 0.8
    assert precision_and_recall(
        "db_host=localhost user=admin password=[secret|hunter2]"
    ) == (1, 1)


def test_precision_and_recall_on_prose_examples():
    precision, recall = precision_and_recall(PROSE_EXAMPLES)
    assert precision >= 0.9 and recall >= 0.75


def test_redacts_entire_password_with_special_characters_and_preserves_context(spark):
    passwords = ["cold9-Tea!41", "red5Wagon#south", "Tr0ub4dor&3", "x7*Marks"]
    docs_df = documents(
        spark,
        [
            (doc_id, f"The password is {password}, so keep it safe!")
            for doc_id, password in enumerate(passwords)
        ],
    )
    assert collect_row_counts(redact_personal_data(docs_df), "text") == {
        ("The password is [SECRET], so keep it safe!",): 4
    }


def test_precision_and_recall_on_held_out_handwritten_examples():
    precision, recall = precision_and_recall(HELD_OUT_EXAMPLES)
    assert precision >= 0.7 and recall >= 0.6


def test_precision_and_recall_on_held_out_generated_examples():
    texts, expected_spans = zip(*generate_training_sentences(300, seed=1), strict=True)
    predicted_spans = starter_tagger().tag(pa.array(texts))
    n_correct = sum(
        len(set(predicted) & set(expected))
        for predicted, expected in zip(predicted_spans, expected_spans, strict=True)
    )
    assert n_correct > 0.95 * max(
        sum(map(len, predicted_spans)), sum(map(len, expected_spans))
    )


def test_combines_pattern_and_tagger_spans_with_code_point_offsets(spark):
    text = "🙂 é Write to Dr. Ann Émery at ann@example.com, call (212) 555-0147 "
    text += "or visit 12 Mill Road now; password=3fa94c07be51d2"
    docs_df = documents(spark, [(1, text)])
    assert [
        (span.kind, text[span.start : span.end], span.is_pattern)
        for span in find_personal_data(docs_df).first().spans
    ] == [
        ("email", "ann@example.com", True),
        ("phone", "(212) 555-0147", False),
        ("address", "12 Mill Road", False),
        ("name", "Ann Émery", False),
        ("secret", "3fa94c07be51d2", False),
    ]
    redacted = "🙂 é Write to Dr. [NAME] at [EMAIL], call [PHONE] or visit [ADDRESS] now; password=[SECRET]"
    assert redact_personal_data(docs_df).first().text == redacted


def test_clean_texts_have_no_spans_and_long_texts_are_fully_scanned(spark):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Licensed under the Apache License, Version 2.0.",
        "Buy Buy " * 500,
        *map(prose, range(50), [300] * 50),
    ]
    rows = [*enumerate(clean_texts), *[(None, f"{prose(1, 100_000)} 10.0.0.7")] * 2]
    span_counts_df = find_personal_data(documents(spark, rows)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert collect_row_counts(span_counts_df, "*") == Counter(
        (doc_id, int(doc_id is None)) for doc_id, _ in rows
    )


def test_tagger_learns_new_span_kind_from_labelled_data(spark):
    rows = [
        (f"see file QX-{100 + i} and room {100 + i}", [("case", 9, 15)])
        for i in range(40)
    ] + [("none", None), (None, [])]
    tagger = fit_pii_tagger(
        spark.createDataFrame(
            rows, "text string, spans array<struct<kind: string, start: int, end: int>>"
        )
    )
    assert tagger.tag(pa.array(["in ZB-771 or 771", ""])) == [[Span("case", 3, 9)], []]


@pytest.mark.parametrize("operator", [find_personal_data, redact_personal_data])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).count() == 0
