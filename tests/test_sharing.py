import hashlib
import re

import pytest

from maintlens.fleet.own_diagnostic import as_records
from maintlens.sharing import queries
from tests.builders import at, frame, server, start, update
from tests.support import collect_by_key, values

# Dummy seed for tests; not a real secret.
SEED = "test-seed"

FINDINGS_COLUMNS = "Severity,Finding,Evidence,Recommendation"

RECORD_SCHEMA = "sweep_id bigint, server string, call_id bigint, set_name string, row_num bigint, record map<string, string>"
NAME_SCHEMA = "server string, object_type string, original_name string"


def token(prefix, name):
    return (
        prefix + hashlib.md5(f"{SEED}|{name.lower()}".encode()).hexdigest()[:8].upper()
    )


def server_token(upper_name):
    return (
        "SRV_" + hashlib.sha256(f"{SEED}|{upper_name}".encode()).hexdigest()[:8].upper()
    )


def test_column_headers_are_resolved_per_row_when_schema_varies_within_result_set(
    spark,
):
    documents = [
        '{"object_name":"t","max_ms":1}',
        '{"object_name":null,"max_ms":2}',
        '{"max_ms":3,"run_label":"a"}',
    ]
    rows = [("S1", "TopTables", n, document) for n, document in enumerate(documents, 1)]
    envelope_df = frame(
        spark, "server string, set_name string, row_num bigint, row_data string", rows
    )
    assert collect_by_key(as_records(envelope_df, 1), "row_num", "record") == {
        1: {"TableName": "t", "MaxMs": "1"},
        2: {"TableName": None, "MaxMs": "2"},
        3: {"MaxMs": "3", "RunLabel": "a"},
    }
