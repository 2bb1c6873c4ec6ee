"""Header rules: dropping, suffix stripping, snake case and collisions."""

from __future__ import annotations

import pytest

from tourcube.operators.columns import (
    DEFAULT_RULES,
    HeaderCollisionError,
    HeaderRules,
    check_header,
    clean_header,
    drop_columns,
    snake_case_columns,
    strip_language_suffix,
)


def test_rules_on_names():
    rules = DEFAULT_RULES
    assert rules.clean_name("territorio_en") == "territorio"
    assert rules.clean_name("a_enb") == "a_enb"
    assert rules.clean_name("sexo_EN") == "sexo_en"
    assert rules.snake_case(" Obs Value ") == "obs_value"
    assert rules.snake_case("Obs#Value") == "obs#value"
    assert rules.is_dropped("territorio_es") and rules.is_dropped("notas_observacion")
    assert not rules.is_dropped("territorio_ES") and not rules.is_dropped("notas_observacion_en")


def test_hash_suffix_headers():
    rules = HeaderRules(
        english_suffix="#en",
        spanish_suffix="#es",
        metadata_columns=("CONFIDENCIALIDAD_OBSERVACION#en", "NOTAS_OBSERVACION", "ESTADO_OBSERVACION_CODE"),
    )
    names = ["TERRITORIO#en", "TERRITORIO#es", "TERRITORIO_CODE", "NOTAS_OBSERVACION", "NOTAS_OBSERVACION#en",
             "TERRITORIO#ES", " Obs Value "]
    assert rules.renames(names) == [
        ("TERRITORIO#en", "territorio"),
        ("TERRITORIO_CODE", "territorio_code"),
        ("NOTAS_OBSERVACION#en", "notas_observacion"),
        ("TERRITORIO#ES", "territorio#es"),
        (" Obs Value ", "obs_value"),
    ]


def test_dataframe_renames(spark):
    df = spark.createDataFrame([("a", "b", "c", "d")], "territorio_en string, territorio_es string, `X Y` string, notas_observacion string")
    assert drop_columns(df).columns == ["territorio_en", "X Y"]
    assert strip_language_suffix(df).columns == ["territorio", "territorio_es", "X Y", "notas_observacion"]
    assert snake_case_columns(df).columns == ["territorio_en", "territorio_es", "x_y", "notas_observacion"]
    assert clean_header(df).columns == ["territorio", "x_y"]


def test_collision_names_both_columns(spark):
    df = spark.createDataFrame([("F", "F", "Female")], "sexo_code string, sexo string, sexo_en string")
    with pytest.raises(HeaderCollisionError, match="'sexo' from 'sexo', 'sexo_en'"):
        clean_header(df)
    assert DEFAULT_RULES.collisions(df.columns) == {"sexo": ["sexo", "sexo_en"]}
    check_header(["sexo_code", "sexo_en"])
