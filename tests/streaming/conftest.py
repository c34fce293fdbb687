import re

import pytest

from rollbook.sources.files import read_stream


class ManualStreamSource:
    """File-based streaming source that tests append rows to with `send`."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self._spark, self._path = spark, str(folder)
        self.stream = read_stream(spark, self._path, schema)

    def send(self, *rows):
        self._spark.createDataFrame(list(rows), self.stream.schema).coalesce(
            1
        ).write.mode("append").parquet(self._path)


@pytest.fixture
def inbox_of(spark, tmp_path):
    return lambda schema: ManualStreamSource(spark, tmp_path / "inbox", schema)


@pytest.fixture
def target(tmp_path):
    return f"{tmp_path}/target"


@pytest.fixture
def state_inputs(capsys):
    """Return a helper that waits for a query to finish and lists the input columns of its state function."""

    def get_input_columns(query):
        query.awaitTermination()
        query.explain()
        arguments = re.search(
            r"FlatMapGroupsInPandasWithState \w+\((.*?)\)", capsys.readouterr().out
        )[1]
        return re.findall(r"(\w+)#", arguments)

    return get_input_columns


@pytest.fixture
def fail_once(monkeypatch):
    """Return a helper that patches a method to raise on its next call, simulating a job crash."""

    def inject_failure(obj, method_name):
        def raise_once(*args, **kwargs):
            monkeypatch.undo()
            raise OSError("lost")

        monkeypatch.setattr(obj, method_name, raise_once)

    return inject_failure
