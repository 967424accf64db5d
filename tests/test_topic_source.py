"""Options that the message-bus source is opened with, recorded on a stand-in reader."""

import pytest

from tidemark.operators.state import conform
from tidemark.spec import EMP


class Reader:
    """Takes a stream reader's calls and returns what it was told on ``load``."""

    def __init__(self):
        self.source, self.options = None, {}

    def format(self, source):
        self.source = source
        return self

    def option(self, name, value):
        self.options[name] = value
        return self

    def load(self):
        return self


class Session:
    @property
    def readStream(self):
        return Reader()


def test_missing_columns_take_their_defaults(spark):
    rows = spark.createDataFrame([(1, None)], "emp_id int, status string")
    row = conform(rows, EMP.state_schema, {"dept_name": "Unassigned", "status": "active", "is_deleted": True}).first()
    # A default stands in for a missing column, not for a NULL in one that is there.
    assert (row.dept_name, row.status, row.is_deleted, row.email) == ("Unassigned", None, True, None)
    assert conform(rows, EMP.state_schema).first().is_deleted is False
