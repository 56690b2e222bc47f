"""Loading into a database over JDBC, stored rate documents, and the command line."""

from __future__ import annotations

import json
import uuid
from surveystar.sources.rates import rates_scan, read_rates_json

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_rates_from_a_stored_document(spark, tmp_path):
    # an invented rate document, as a rate service would return it
    doc = {"base": "USD", "rates": {"USD": 1.0, "EUR": 0.92, "ZZZ": 0.0}}
    path = tmp_path / "rates.json"
    path.write_text(json.dumps(doc, indent=2))
    got = sorted(tuple(r) for r in rates_scan(read_rates_json(spark, str(path))).collect())
    assert got == [("EUR", 0.92), ("USD", 1.0)]
