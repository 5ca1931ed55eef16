"""Secret spans against plain patterns, and strings that only their novelty gives away. All secrets are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import pytest

from gridspark.llm import jobs, secret_scan

FORMS = {
    "assign": r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "(AKIA[A-Z0-9]+)",
    "hex": "([0-9a-f]+)",
}
LEAST = {"assign": 12, "access": 18, "hex": 16}


def plain_spans(text):
    found = [
        (m.start(), list(FORMS).index(kind), f"{kind}:{m.start()}:{m.end()}")
        for kind, pattern in FORMS.items() for m in re.finditer(pattern, text or "") if len(m[1]) >= LEAST[kind]
    ]
    return [s for *_, s in sorted(found)]


def spans(docs, dictionary=b""):
    rows = docs.select("doc_id", secret_scan.secrets(docs["text"], dictionary).alias("found")).collect()
    return {r["doc_id"]: [f"{s.kind}:{s.start}:{s.end}" for s in r["found"]] for r in rows}


def test_known_forms(make_docs):
    rng = random.Random(3)
    parts = ["token", "TOKEN", "toKen", "ſecret", "api_key", "ApiKey", "=", ":", " ", "  ", '"', "'", "\n", "é😀", "AKIA", "ABCD1234", "XYZ9" * 4,
             "deadbeef", "0123456789abcdef", "secret", "a.b/c+d=e", "passwd"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)]
    texts += [None, "", "token=token:abcdefghijklm", "é token = 'abcdefghijkl'", "0123456789abcdef" * 50_000]
    docs = make_docs(texts)
    found = {i: [s for s in listed if not s.startswith("novel")] for i, listed in spans(docs).items()}
    assert found == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_novel_strings(spark, make_docs, corpus):
    rng = random.Random(8)
    code = "load settings from the server config; parser and reader return a signature for each function"
    dictionary = secret_scan.identifier_dictionary(corpus.select("text").union(make_docs([code] * 50).select("text")))
    random_strings = [base64.b64encode(rng.randbytes(17)).decode()[:-1] + "7" for _ in range(200)]
    texts = [f"Connect to the server, then send the header\nAuthorization: Bearer {s}\nand wait for the response." for s in random_strings]
    plain = ["passwords are set in config/server/settings_v2_server_config", "the token parser reads parser_token_reader_token_2 first",
             "a secret\nabcdefgh12345678XYZ on the next line", "no announcement: Zx81kQmP04vvTr9s", "token 1111-1111-1111-1111-1111",
             "the signature of the function signature_function_signature2 is short"]
    found = spans(make_docs(texts + plain), dictionary)
    at = texts[0].index(random_strings[0])
    assert sum(found[i] == [f"novel:{at}:{at + 24}"] for i in range(200)) >= 198
    assert not any(found[200 + i] for i in range(len(plain)))


def test_a_repeated_secret_stays_novel(make_docs):
    secret = "q7Zk29XvLm04TtRw81"
    assert len(spans(make_docs([f"bearer {secret} or {secret}, again {secret}"]))[0]) == 2


def test_long_strings_count_whole(make_docs):
    secret = base64.b64encode(random.Random(1).randbytes(30_000)).decode()
    assert spans(make_docs([f"private key {secret} end"]))[0][-1].startswith("novel:12:")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_corpus(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    texts = {r.doc_id: r.text for r in jobs.table(spark, base, "documents").collect()}
    found = jobs.document_secrets(spark, base).collect()
    assert len(found) >= len(texts)
    for r in found:
        plain = plain_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(plain).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(k) for s in plain) for k in FORMS)
        assert set(plain) <= set(r.spans.split(","))


def test_empty_table(make_docs):
    assert secret_scan.identifier_dictionary(make_docs([])).endswith(b"signature")
    assert spans(make_docs([])) == {}
