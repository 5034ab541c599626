"""The command line: exit status, report only on success, first failing log stops the load."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from chronolake import cli


def test_validate_exit_status(spark, small, data_root):
    assert cli.main(["validate", "--data", small, "--tables", "purchase,product_item"]) == 0
    assert cli.main(["validate", "--data", f"{data_root}/odd", "--tables", "purchase"]) == 1
