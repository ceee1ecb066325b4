"""Secret scans. All credentials are invented for these tests."""

from __future__ import annotations

import random
import re
import string

from quarry.llm.secrets import with_secrets

ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def plain_search(text):
    """Known formats by whole matches that are then measured."""
    found = [("assign", *m.span()) for m in re.finditer(ASSIGNED, text, re.IGNORECASE | re.ASCII) if len(m.group(2)) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) >= 20]
    return found + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m.group()) >= 24]


def test_known_formats(spark):
    rng = random.Random(8)
    parts = ["password", "TOKEN", "api_key", "apikey", "ſecret", "=", ": ", '"', " ", "\n", "abc", "0123456789ab", "AKIA", "QRSTUVWX", "hunter22", "é", "😀", "."]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(400)] + [None, ""]
    docs = spark.createDataFrame([(i, x, "old") for i, x in enumerate(texts)], "doc_id long, text string, secrets string")
    for row in with_secrets(docs).collect():
        got = [tuple(x) for x in row.secrets]
        assert sorted(x for x in got if x[0] != "random") == sorted(plain_search(texts[row.doc_id] or ""))
        assert [x[1] for x in got] == sorted(x[1] for x in got)
    assert with_secrets(docs.limit(0)).count() == 0


def test_random_strings_stand_out(spark):
    rng = random.Random(9)
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=32)) for _ in range(200)]
    harmless = ["2f1c9a52-0d7e-4b3c-9a51-7be1c02d9f11", "D41D8CD98F00B204E9800998ECF8427E", "user_profile_settings_2024", "internationalisation", "12345678901234567890",
                "SuperLongClassNameFactoryBean2", "z" * 100_000 + "1", "-" * 80, "2024-01-05/12-30-00/report"]
    docs = spark.createDataFrame([(i, f"see {x} there") for i, x in enumerate(keys + harmless)], "doc_id long, text string")
    found = {r.doc_id: [tuple(x) for x in r.secrets] for r in with_secrets(docs).collect()}
    assert sum(found[i] == [("random", 4, 36)] for i in range(200)) >= 190
    assert [found[200 + i] for i in range(len(harmless))] == [[]] * len(harmless)
