"""Source tables of a few made-up rows, for tests."""

import datetime as dt

from roadlens import schemas
from roadlens.sources.tables import SourceTables

UPDATED = dt.datetime(2024, 6, 1)


def _row(schema, defaults, values):
    unknown = set(values) - {field.name for field in schema.fields}
    assert not unknown, unknown
    return tuple((defaults | values).get(field.name) for field in schema.fields)


def occurrence(number, **values):
    return _row(schemas.OCCURRENCE, dict(
        num_ocorrencia=number, cod_concessionaria=7, cod_status="F", data_ocorrencia=20240510, hora_ocorrencia="101500",
        nome_reduzido_rodovia="SP330", num_km=12, qtd_complemento=0, ind_relatorio_concessionaria=1,
        dt_atualizacao=UPDATED), values)


def accident(number, **values):
    return _row(schemas.ACCIDENT, dict(
        num_ocorrencia=number, cod_concessionaria=7, cod_status="F", dt_atualizacao=UPDATED), values)


def tables(spark, **rows):
    """Tables with the given rows; those not given are empty."""
    given = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in schemas.SOURCE_SCHEMAS.items()}
    return SourceTables(spark, "", given)
