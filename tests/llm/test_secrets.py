"""Secret scans: pattern spans against a plain search, and literals followed to their names.

All keys, passwords and tokens below are made up for the tests.
"""

import hashlib
import random
import re
import time

from tabletalk.llm import secrets
from tabletalk.llm.queries import document_secrets


def literals(text):
    return [text[s["start"]:s["end"]] for s in secrets.find(text) if s["kind"] == 3]


def test_literals_of_sensitive_names():
    assert literals('db_password = "zebra-41-Quilt"') == ["zebra-41-Quilt"]
    assert literals("DB_PASS=zebra41Quilt77xyzzy\nport: 8080") == ["zebra41Quilt77xyzzy"]
    assert literals("{'client_secret': 'zebra41Quilt'}") == ["zebra41Quilt"]
    assert literals("$cfg['authToken'] => 'zebra41Quilt'") == ["zebra41Quilt"]
    assert literals('accessKey: string = "zebra41Quilt"; title: string = "The-Quilt-77"') == ["zebra41Quilt"]
    assert literals("password_file = '/etc/app/pw-41.txt'") == []
    assert literals('title = "zebra41Quilt"; password = "changeme-now"; token = read("zebra41Quilt")') == []
    assert literals("Password: information about passwords") == []


def test_constants_are_followed():
    assert literals('a = "zebra-41-Quilt"\nb = a\nsettings.password = b') == ["zebra-41-Quilt"]
    assert literals('password = half + "41-Quilt"\nhalf = "zebra-7-"') == ["41-Quilt", "zebra-7-"]
    assert literals('a = b\nb = a\nsecret = a\na = "zebra-41-Quilt"') == ["zebra-41-Quilt"]
    assert literals('a = "zebra-41-Quilt"\nb = a\ntitle = b') == []


def plain_base(text):
    found = []
    for kind, pattern, flags, good in (
            ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A,
             lambda m: len(m[2]) >= 12),
            ("access", "AKIA[A-Z0-9]+", 0, lambda m: len(m[0]) >= 18), ("hex", "[0-9a-f]+", 0, lambda m: len(m[0]) >= 16)):
        found += [(m.start(), ("assign", "access", "hex").index(kind), f"{kind}:{m.start()}:{m.end()}")
                  for m in re.finditer(pattern, text, flags) if good(m)]
    return [s for _, _, s in sorted(found)]


def test_documents_against_a_plain_search(spark, scratch):
    pick = random.Random(4)
    pieces = ["token", "Secret", "apiKey", "api_key", "=", ": ", '"', "'", " ", "AKIA", "A7B9" * 4, "0f3a" * 5, "é", "😀", "\n", "+", "x.y"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(0, 30))) for _ in range(400)] + [None, "", "a=" * 20000]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, found string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in document_secrets(spark, scratch).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        base = plain_base(text or "")
        assert rows[i].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [s for s in rows[i].spans.split(",") if s and not s.startswith("literal")] == base
        assert (rows[i].n_assign, rows[i].n_access, rows[i].n_hex) == tuple(
            sum(s.startswith(k) for s in base) for k in ("assign", "access", "hex"))


def test_time_grows_with_length_only():
    for piece in ("a", "a=", "a='", 'password = "', "a + ", "k = a + ", "\\", "token: ", "=" * 3, "x1 = x2\n"):
        began = time.process_time()
        secrets.find(piece * 100_000)
        assert time.process_time() - began < 10, piece
