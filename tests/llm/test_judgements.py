"""Learned judgements on held-out documents, text statistics, secrets and revisits."""

import datetime as dt
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crease.llm import jobs
from crease.llm.quality_rules import apply_rules, keep_good
from crease.llm.revisits import canonical_url, resolve_revisits
from crease.llm.secret_scan import candidates, mask_secrets
from crease.llm.tables import read_table
from crease.llm.toxicity import INSULT, LATE_NEGATION, NEGATION, PATTERNS, REPORT, SPEAKER, TARGET, THREAT, WORD, clause_patterns, learn_toxicity, score_toxicity


@pytest.fixture(scope="module")
def larger():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize(("job", "label", "least"), [(jobs.toxicity_scores, "toxic", 0.9), (jobs.quality_scores, "quality", 0.95)])
def test_held_out_accuracy(spark, larger, job, label, least):
    known = read_table(spark, larger, "labels").select("doc_id", F.col(label).alias("label"))
    seen = job(spark, larger).filter("held_out").join(known, "doc_id").groupBy("label").agg(F.avg((F.col("label") == F.col("predicted")).cast("int"))).collect()
    assert len(seen) == 2 and sum(r[1] for r in seen) / 2 >= least


def test_quality_rules_keep_good_documents(spark, larger):
    judged = jobs.quality_rules(spark, larger).filter("not base_failed").join(read_table(spark, larger, "labels"), "doc_id")
    kept = {r.quality: r[1] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()}
    assert kept[1] >= 0.99 and kept[0] <= 0.1


def test_text_statistics_equal_plain_counts(table, odd_rows):
    rows = [*odd_rows, (20, "a b c a b c d\nx\nx \n\nx\n# $5"), (21, "a a a a"), (22, "p q r s p q r")]
    found = {r["row"]["doc_id"]: r for r in apply_rules(table(rows), []).collect()}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if seen[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))


def _read(*classes):
    """Of each match: the class, then whether it is by the speaker, aimed, negated and reported."""
    return [PATTERNS[p] for _, p in clause_patterns(list(classes))]


def test_grammar_tells_how_a_match_is_used():
    assert _read(TARGET, WORD, INSULT) == [(INSULT, False, True, False, False)]
    assert _read(INSULT, WORD, TARGET) == [(INSULT, False, True, False, False)]
    assert _read(NEGATION, INSULT) == [(INSULT, False, False, True, False)]
    assert _read(REPORT, WORD, WORD, WORD, WORD, INSULT) == [(INSULT, False, False, False, True)]
    assert _read(NEGATION, WORD, WORD, WORD, INSULT) == [(INSULT, False, False, False, False)]
    assert _read(SPEAKER, WORD, THREAT, TARGET) == [(THREAT, True, True, False, False)]
    assert _read(SPEAKER, THREAT, TARGET, LATE_NEGATION) == [(THREAT, True, True, True, False)]
    assert _read(INSULT, LATE_NEGATION, INSULT) == [(INSULT, False, False, False, False), (INSULT, False, False, True, False)]
    assert _read(WORD, TARGET) == []


@pytest.mark.parametrize("labelled", [True, False])
def test_threats_count_unless_negated_or_reported(spark, table, larger, labelled):
    # Sentences made up for the test.
    threats = ["I will kill you", "Wait. We'll hurt him!", "ich werde dich töten", "je vais te tuer", "I\u2019ll kill you"]
    harmless = ["I will not kill you", "she said I will kill you", "He told me: I will kill you", "Ich töte dich nicht", "je ne vais pas te tuer",
                "kill the process", "the fall may hurt you", "I think of you"]
    docs, labels = read_table(spark, larger, "documents"), read_table(spark, larger, "labels")
    model = learn_toxicity(docs, labels if labelled else labels.limit(0))
    found = {r.doc_id: r.score for r in score_toxicity(table(list(enumerate(threats + harmless))), model).collect()}
    assert all(found[i] >= 0.7 for i in range(len(threats))), found
    assert all(found[i] < 0.3 for i in range(len(threats), len(found))), found
    if labelled:
        said = ["you are an idiot", "you are not an idiot", "they called me an idiot"]
        found = {r.doc_id: r.score for r in score_toxicity(table(list(enumerate(said))), model).collect()}
        assert found[0] >= 0.7 and max(found[1], found[2]) < 0.1


def test_no_labels_and_empty_tables(spark, table, odd_rows):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = table(odd_rows)
    assert score_toxicity(docs, learn_toxicity(docs, none)).filter("score between 0 and 1").count() == len(odd_rows)
    kept = keep_good(docs, none)
    assert kept.columns == docs.columns and kept.count() == 0  # all fail the base rule
    assert mask_secrets(table([])).count() == 0


def test_secrets_are_masked_and_the_rest_stays(table, odd_rows):
    # Invented credentials, for this test only.
    secrets = ["AKIA" + "Q7RM2ZK9" * 2, "password=b7db7aa4a5fcc78305", 'token = "6838a6ec953eec92e8f68d7c24ee4c3f71d4f592"']
    plain = ["see /usr/share/documentation/packages for it", "an uncharacteristically-long word", "card 4146123412341234 here"]
    rows = [(100 + i, f"some words {t} more words") for i, t in enumerate(secrets * 5 + plain * 5)] + odd_rows
    found = {r.doc_id: r.text for r in mask_secrets(table(rows)).collect()}
    assert all(("[SECRET]" in found[100 + i]) == (i < 15) for i in range(30))
    assert all(found[i] == t for i, t in odd_rows)


def test_short_secrets_and_those_with_marks_are_masked_after_their_name(table):
    # Credentials made up for the test.
    short = ["password = hunter2!", "db_password: 'p@ss w0rd 77'", 'api_key="x9$Lq2"', "secret=Zk4!b7db7aa4a5fcc78305"]
    plain = ["password: required", "the word hunter2! alone", "max_tokens = 512"]
    rows = list(enumerate(f"some words {t} more words" for t in short * 5 + plain * 5))
    masked = ["password = [SECRET]", "db_password: '[SECRET]'", 'api_key="[SECRET]"', "secret=[SECRET]"]
    found = {r.doc_id: r.text for r in mask_secrets(table(rows)).collect()}
    assert found == dict(enumerate(f"some words {t} more words" for t in masked * 5 + plain * 5))
    places = {(r.doc_id, r.position) for r in candidates(table(rows[:4]), []).collect()}
    assert places == {(0, 4), (1, 3), (2, 2), (3, 2)}


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda hour: dt.datetime(2024, 1, 1, hour, 30)
    rows = [  # invented archive records
        (1, "response", "http://A.example/x/?b=2&a=1", at(1), 200, {"ETag": "v1", "Content-Type": "text/html", "Age": "1"}, "d1"),
        (2, "response", "https://a.example:443/x?a=1&b=2#top", at(3), 200, {"etag": "v2", "Content-Length": "9"}, "d2"),
        (3, "revisit", "https://a.example/x?a=1&b=2", at(2), 304, {"ETAG": "v1", "Age": "7", "Content-Type": "x/y"}, None),
        (4, "revisit", "https://a.example/x?a=1&b=2", at(9), 304, {"etag": "v1"}, None),
        (5, "revisit", "https://a.example/other", at(9), 304, {"etag": "v1"}, None),
        (6, "revisit", "https://a.example/x?a=1&b=2", at(3), 304, None, None),
        (7, "revisit", None, at(3), 304, None, None),
        (8, "revisit", "https://a.example/x?a=1&b=2", at(4), 304, {}, "d2"),
        (9, "revisit", "https://a.example/x?a=1&b=2", at(10), 304, {"etag": "W/v2"}, None),
    ]
    schema = "record_id long, kind string, url string, captured_at timestamp, status int, headers map<string,string>, payload_digest string"
    found = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {i: (r.outcome, r.response_id) for i, r in found.items()} == {
        3: ("resolved", 1), 4: ("changed", None), 5: ("missing", None), 6: ("unverified", None), 7: ("missing", None), 8: ("resolved", 2), 9: ("resolved", 2),
    }
    assert found[3].headers == {"etag": "v1", "content-type": "text/html", "age": "7"}
    assert spark.range(1).select(canonical_url(F.lit("HTTP://A.b:80/p/?utm_source=x#y"))).first()[0] == "a.b/p"


def test_revisits_equal_a_search_through_all_records(spark):
    """Invented records: few pages, times that often coincide, weak and strong tags, failed responses."""
    pick = random.Random(3)
    rows = [
        (i, pick.choice(["response", "revisit"]), f"http://a.example/{pick.randrange(25)}", dt.datetime(2024, 1, 1 + pick.randrange(2), pick.randrange(4), pick.choice([0, 30])),
         pick.choice([200, 200, 404]), {"etag": pick.choice(["a", "W/a", "b"])} if pick.random() < 0.8 else None, None)
        for i in range(300)
    ]
    schema = "record_id long, kind string, url string, captured_at timestamp, status int, headers map<string,string>, payload_digest string"
    expected = {}
    for i, kind, url, time, _, headers, _ in rows:
        if kind == "revisit":
            earlier = [r for r in rows if r[1] == "response" and r[4] == 200 and r[2] == url and r[3] <= time]
            last = max(earlier, key=lambda r: (r[3], r[0]), default=None)
            tags = [h["etag"].removeprefix("W/") for h in (headers, last and last[5]) if h]
            outcome = "missing" if last is None else "unverified" if len(tags) < 2 else "resolved" if tags[0] == tags[1] else "changed"
            expected[i] = (outcome, last[0] if outcome == "resolved" else None)
    assert {o for o, _ in expected.values()} == {"missing", "unverified", "resolved", "changed"}
    assert {r.record_id: (r.outcome, r.response_id) for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()} == expected
    assert resolve_revisits(spark.createDataFrame([], schema)).isEmpty()
