"""Test PII detection against a pure-Python reference. All addresses and numbers are synthetic."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from rubricate.llm import jobs
from rubricate.llm.personal_data import (
    CANDIDATE,
    Bootstrap,
    find_mentions,
    find_personal_data,
    learn_identifiers,
    redact,
)
from rubricate.storage.scratch import materialize
from tests.llm.corpora import (
    sort_rows,
    make_edge_case_rows,
    make_edge_case_df,
    generate_text,
    table,
)

CARD_NUMBER = "4111 1111 1111 1111"


def is_luhn_valid(digits: str) -> bool:
    doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, _: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda _, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
}


def proven(text: str) -> list[tuple[int, int, str]]:
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[0])


def reference_bootstrap_spans(texts: list[str], settings: Bootstrap) -> set[tuple]:
    """Return the spans added by bootstrapping as (doc_id, start, end, kind) tuples."""
    known, graph, candidates = {}, defaultdict(set), []
    for doc_id, text in enumerate(texts):
        spans = proven(text)
        for match in re.finditer(CANDIDATE.pattern, text, re.ASCII):
            in_rule_span = any(
                kind and s <= match.start() and match.end() <= e for s, e, kind in spans
            )
            if len(match[0]) >= 6 and not in_rule_span:
                spans.append((*match.span(), None))
        for start, end, kind in spans:
            instance = re.sub("[ ()-]", "", text[start:end].lower())
            if kind:
                known[instance] = 1.0, kind
            else:
                candidates.append((doc_id, start, end, instance))
            *_, left2, left1 = re.findall("[a-z]+", text[:start].lower())
            right1, right2, *_ = re.findall("[a-z]+", text[end:].lower())
            for pattern in [
                (left1, None),
                (left2, left1, None),
                (left1, None, right1),
                (None, right1, right2),
            ]:
                graph[pattern].add(instance)
    while True:
        learned = {}
        for instances in graph.values():
            support = Counter()
            for confidence, kind in map(known.get, instances & known.keys()):
                support[kind] += round(confidence, 9)
            for kind, total in support.items():
                scored_label = round(total, 9) / (len(instances) + settings.doubt), kind
                if scored_label[0] >= settings.min_confidence:
                    for candidate in instances - known.keys():
                        learned[candidate] = max(
                            scored_label, learned.get(candidate, scored_label)
                        )
        if not learned:
            return {
                (*location, known[candidate][1])
                for *location, candidate in candidates
                if candidate in known
            }
        known |= learned


def detect_spans(
    spark, texts: list[str], by_rule: bool, **options
) -> list[list[tuple]]:
    rows = sorted(
        find_personal_data(table(spark, list(enumerate(texts))), **options).collect()
    )
    return [[span[:3] for span in row.spans if span.by_rule == by_rule] for row in rows]


def detect_learned_values(spark, texts: list[str], **options) -> list[tuple[str, str]]:
    texts_with_spans = zip(texts, detect_spans(spark, texts, by_rule=False, **options))
    return [
        (kind, text[start:end])
        for text, spans in texts_with_spans
        for start, end, kind in spans
    ]


def test_rules_match_reference_regexes(spark):
    fragments = [
        *"0123456789. -+@()ab_%é\n\U0001f600",
        "255",
        "256",
        "0.0",
        "0000001",
        "x.org",
        CARD_NUMBER,
    ]
    fragments += [
        "a@b.c",
        "1.2.3.4",
        "+1 (202) 555-0100",
        "99999999999999999999",
        "378282246310005",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "300.1.2.3.4",
        "1.2.3.4.5.6.7.8",
        f"+{CARD_NUMBER[:-2]}9",
        f"{CARD_NUMBER} 1",
    ]
    assert detect_spans(spark, texts, by_rule=True) == list(map(proven, texts))


def test_context_patterns_detect_identifiers_missed_by_rules(spark):
    texts = [f"Please ring me on +44 20 7946 00{n:02d} today" for n in range(9)]
    texts += [f"Just write to user{n}@example.org instead" for n in range(9)]
    texts += [f"A login from 192.0.2.{n} failed" for n in range(9)]
    texts += [
        "Ring me on (020) 7946 0999.",
        "Write to kim [at] example.org",
        "from 2001:db8::7",
    ]
    texts += [
        "The wall said 020-7946-0999",
        "Order 7946 0123 of 2024-01-15 is version 10.2.1",
    ]
    assert detect_learned_values(spark, texts) == [
        ("phone", "(020) 7946 0999"),
        ("email", "kim [at] example.org"),
        ("ip", "2001:db8::7"),
        ("phone", "020-7946-0999"),
    ]


def test_learned_identifiers_bootstrap_new_patterns_with_lower_confidence(spark):
    texts = [f"ring +1 202 555 01{n:02d}" for n in range(90)]
    texts += [
        f"{keyword} 555-01{n:02d}" for n in range(8) for keyword in ("ring", "fax")
    ]
    texts += ["fax 555-0199"]
    docs = spark.createDataFrame(enumerate(texts), "document BIGINT, text STRING")
    learned_df = learn_identifiers(materialize(find_mentions(docs)))
    rounds = sorted(learned_df.groupBy("round", "kind", "confidence").count().collect())
    assert rounds[:2] == [(0, "phone", 1.0, 90), (1, "phone", 0.9, 8)]
    assert rounds[2:] == [(2, "phone", pytest.approx(8 * 0.9 / 11), 1)]


def test_custom_seeds_bootstrap_new_identifier_kind(spark):
    seeds = [("student", f"s-20240{n}") for n in range(6)] + [
        (None, "S202406"),
        ("student", None),
    ]
    seeds_df = spark.createDataFrame(seeds, "kind STRING, value STRING")
    texts = [f"Student number: S20240{n}" for n in range(7)]
    assert detect_learned_values(spark, texts, seeds=seeds_df) == [
        ("student", text[-7:]) for text in texts
    ]


def test_small_seed_set_finds_all_held_out_tokens_in_sample_documents(
    spark, medium_dir
):
    docs = jobs.read(spark, medium_dir, "documents")
    tokens = {
        (doc_id, *match.span(1)): match[1].lower()
        for doc_id, text in docs.select("doc_id", "text").collect()
        for match in re.finditer(r'token = "(\w+)"', text or "", re.IGNORECASE)
    }
    seeds = [("secret", token) for token in sorted(set(tokens.values()))[:4]]
    result_df = find_personal_data(
        docs, spark.createDataFrame(seeds, "kind STRING, value STRING")
    )
    learned_df = result_df.selectExpr("doc_id", "inline(spans)").where("NOT by_rule")
    assert sort_rows(learned_df.select("doc_id", "start", "end")) == sort_rows(tokens)
    assert len(set(tokens.values())) > 2 * len(seeds)


def test_seeds_support_frequent_context_but_not_generic_context(spark):
    student_ids = [f"S{n:07d}" for n in range(500)]
    texts = [f"Student number: {student_id}" for student_id in student_ids]
    texts += [
        f"See the {value}"
        for value in [*student_ids[:4], *(f"RFC{n:04d}" for n in range(9))]
    ]
    seeds_df = spark.createDataFrame(
        [("student", value) for value in student_ids[:4]], ["kind", "value"]
    )
    expected = [
        ("student", student_id) for student_id in [*student_ids, *student_ids[:4]]
    ]
    assert sorted(detect_learned_values(spark, texts, seeds=seeds_df)) == sorted(
        expected
    )


def test_redact_replaces_only_detected_spans(spark):
    cases = {
        "\ufeff\U0001f600 a@b.org\ufeff, 10.0.0.1\n": "\ufeff\U0001f600 [email]\ufeff, [ip]\n",
        "root@10.0.0.1.example.org or 10.0.0.2": "[email] or [ip]",
        CARD_NUMBER: "[card]",
        "é 1.2.3.4 " * 30_000: "é [ip] " * 30_000,
    }
    docs = table(spark, list(enumerate(cases))).selectExpr(
        "*", "1 AS spans", "2 AS row"
    )
    expected = [(doc_id, text, 1, 2) for doc_id, text in enumerate(cases.values())]
    assert sort_rows(
        redact(docs).select("doc_id", "text", "spans", "row")
    ) == sort_rows(expected)
    assert sort_rows(redact(make_edge_case_df(spark))) == sort_rows(
        make_edge_case_df(spark)
    )
    assert redact(docs.limit(0)).isEmpty()


def test_does_not_learn_from_duplicate_mentions_or_generic_contexts(spark):
    texts = ["Our hotline +44 20 7946 0000"] * 50 + ["Our hotline 2024-01-15"]
    texts += [f"See the +44 20 7946 01{n:02d}" for n in range(10)]
    texts += [f"See the RFC{n:04d}" for n in range(10)]
    assert detect_learned_values(spark, texts) == []


@pytest.mark.parametrize(
    "settings", [Bootstrap(), Bootstrap(min_confidence=0.35, doubt=1)]
)
def test_bootstrapping_matches_reference_implementation(spark, settings):
    rng = random.Random(1)
    vocab = generate_text(0, 400).lower().replace(".", "").split()

    def generate_sentence() -> str:
        n = rng.randrange(80)
        kind_index = rng.randrange(2)
        seed = [f"+44 20 7946 0{n:03d}", f"user{n}@example.org"][kind_index]
        value = (
            seed if rng.random() < 0.7 else [f"555-0{n:03d}", f"id{n:04d}"][kind_index]
        )
        a, b, c, d = (
            vocab[kind_index * 20 + int(rng.expovariate(0.05)) % 300] for _ in range(4)
        )
        return f"{a} {b} {value} {c} {d}."

    texts = [" ".join(generate_sentence() for _ in range(3)) for _ in range(150)]
    actual = detect_spans(spark, texts, by_rule=False, bootstrap=settings)
    expected = reference_bootstrap_spans(texts, settings)
    assert {
        (doc_id, *span) for doc_id, spans in enumerate(actual) for span in spans
    } == expected
    assert len(expected) > 20


def test_job_counts_and_hashes_rule_based_spans(spark, medium_dir):
    texts = dict(
        jobs.read(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    rows = jobs.personal_identifiers(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        expected = proven(texts[doc_id] or "")
        serialized = [f"{kind}:{start}:{end}" for start, end, kind in expected]
        assert counts == [
            sum(span[2] == kind for span in expected) for kind in REFERENCE_RULES
        ]
        assert digest == sha256(",".join(serialized).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in serialized] == serialized


def test_long_texts_avoid_quadratic_time_and_stack_overflow(spark):
    texts = [
        fragment * 200_000 for fragment in ("7", "7 ", "a.", "a@", "+1", "a_", "1-a")
    ]
    texts += ["a@b" + ".c" * 100_000, "\U0001f600 1.2.3.4 " * 30_000]
    *unmatched, email_spans, ip_spans = detect_spans(spark, texts, by_rule=True)
    assert unmatched == [[]] * 7 and email_spans == [(0, 200_003, "email")]
    assert ip_spans == [(10 * n + 2, 10 * n + 9, "ip") for n in range(30_000)]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_df(spark)
    assert sort_rows(find_personal_data(docs)) == sort_rows(
        (row[0], []) for row in make_edge_case_rows()
    )
    rows = [
        (None, f"a {CARD_NUMBER}"),
        (None, f"a {CARD_NUMBER}"),
        (1, CARD_NUMBER),
        (1, CARD_NUMBER),
        (1, "none"),
    ]
    result_df = find_personal_data(table(spark, rows)).select("doc_id", "spans.start")
    assert sort_rows(result_df) == sort_rows(
        [(None, [2]), (None, [2]), (1, [0]), (1, [0]), (1, [])]
    )


def test_find_mentions_plan_has_no_python_udfs(spark):
    mentions = find_mentions(
        spark.range(3).selectExpr("id AS document", "string(id) AS text")
    )
    assert "Python" not in mentions._jdf.queryExecution().executedPlan().toString()
