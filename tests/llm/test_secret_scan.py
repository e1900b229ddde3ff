import hashlib
import random
import re
from dataclasses import replace

from flowguard.llm.secret_scan import BASE_RULES, RULES, mask_secrets, scan_new_blobs, scan_secrets, secret_report

# All credentials here are made up for the test.
TEXTS = [None, "", "plain words", "password=token:abcdefgh", "é token = 'abcd1234' x SECRET:short api_key==12345678é", "AKIA" + "A" * 11,
         "xAKIAAKIA0123456789 and " + "0a" * 20 + "g", "🙂 apikey: \"" + "f" * 40 + "\"", "token=token=12345678 passwd=1234567",
         "ghp_" + "a1" * 20, "-----BEGIN PRIVATE KEY-----\nabc\n-----END PRIVATE KEY-----"]


def base_spans(text):
    rules = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
             ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]
    found = [(m.start(), i, kind, m.end()) for i, (kind, pattern, group, least) in enumerate(rules)
             for m in re.finditer(pattern, text or "", re.ASCII) if len(m[group]) >= least]
    return sorted(found)


def test_base_spans_match_plain_search(spark, tmp_path):
    draw = random.Random(3)
    parts = ["token", "=", ":", " ", "'", '"', "AKIA", "ABCDEFGH1234", "deadbeef" * 4, "secret", "Api_Key", "é", "🙂", "abcd", "12345678", "\n", "-", "ſecret"]
    texts = TEXTS + ["".join(draw.choice(parts) for _ in range(draw.randint(1, 25))) for _ in range(1500)]
    frame = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, blob string")
    rows = sorted(scan_secrets(frame, str(tmp_path / "ledger")).collect())
    assert len(rows) == len(texts) and rows[0].blob == "own"
    for r in rows:
        assert [tuple(s) for s in r.secrets if s.kind_order < 3] == base_spans(r.text), r.text
    kinds = [s.kind for r in rows[: len(TEXTS)] for s in r.secrets]
    assert "hosting_token" in kinds and "private_key" in kinds


def test_ledger_scans_only_new_pairs(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    first = spark.createDataFrame([(1, "token=abcdefgh1"), (2, "token=abcdefgh1"), (3, "none")], "path long, text string")
    assert scan_new_blobs(first, ledger).count() == 1
    assert spark.read.parquet(ledger).count() == 2
    more = first.union(spark.createDataFrame([(4, "secret: qwertyuiop")], "path long, text string"))
    assert scan_new_blobs(more, ledger).count() == 2
    assert spark.read.parquet(ledger).count() == 3
    stricter = (replace(BASE_RULES[0], min_value=10, version=2), *RULES[1:])
    assert [len(r.found) for r in scan_new_blobs(more, ledger, rules=stricter).collect()] == [1]
    again = spark.read.parquet(ledger).collect()
    assert sorted(len(r.rules) for r in again) == [1] * 3 + [len(RULES)] * 3


def test_report_and_mask(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = secret_report(spark, folder).collect()
    assert len(rows) == len(texts) and sum(r.n_assign + r.n_access + r.n_hex for r in rows) > 0
    for r in rows:
        listed = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in base_spans(texts[r.doc_id]))
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    masked = [r.text for r in sorted(mask_secrets(frame, str(tmp_path / "ledger")).collect())]
    assert masked[:4] == TEXTS[:4] and masked[4] == "é <assign>' x SECRET:short <assign>é"
    assert masked[7] == "🙂 <assign>\"" and masked[8] == "<assign> passwd=1234567"
    assert mask_secrets(frame.limit(0), str(tmp_path / "empty")).count() == 0


def test_encrypted_keys_are_masked(spark, tmp_path):
    # Keys made up for the test.
    key = "-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    begin = "-----BEGIN PRIVATE KEY-----"
    texts = [f"a {key} b {key}", f"{begin} opens a key. {key}", begin + " well-known" * 50_000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r.text for r in mask_secrets(frame, str(tmp_path / "ledger")).orderBy("doc_id").collect()]
    assert masked == ["a <private_key> b <private_key>", f"{begin} opens a key. <private_key>", texts[2]]


def test_a_column_of_the_same_name_is_replaced(spark, tmp_path):
    frame = spark.createDataFrame([(1, "no secret here", "old")], "doc_id long, text string, secrets string")
    assert [(r.doc_id, r.secrets) for r in scan_secrets(frame, str(tmp_path / "ledger")).collect()] == [(1, [])]
