"""Test that jobs treat empty tables as valid input."""

import inspect

import pytest

from clickloom import cli


def requires_only_data_dir(job) -> bool:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


@pytest.mark.parametrize(
    "name", [name for name, job in cli.jobs().items() if requires_only_data_dir(job)]
)
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert cli.jobs()[name](spark, empty_dir).collect() == []
