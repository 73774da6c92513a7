"""Declared schemas of the source tables and the published column lists.

Every source is read with one of these schemas, so no job depends on type inference, and each output has a fixed
column order.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["cod_concessionaria", "num_ocorrencia"]

OCCURRENCE = T.StructType([
    T.StructField("num_ocorrencia", T.LongType()),
    T.StructField("cod_concessionaria", T.IntegerType()),
    T.StructField("cod_status", T.StringType()),
    T.StructField("data_ocorrencia", T.IntegerType()),
    T.StructField("hora_ocorrencia", T.StringType()),
    T.StructField("num_ocorr_concessionaria", T.StringType()),
    T.StructField("nome_reduzido_rodovia", T.StringType()),
    T.StructField("num_km", T.IntegerType()),
    T.StructField("qtd_complemento", T.IntegerType()),
    T.StructField("cod_sentido_pista", T.StringType()),
    T.StructField("nome_municipio", T.StringType()),
    T.StructField("cod_latitude", T.StringType()),
    T.StructField("cod_longitude", T.StringType()),
    T.StructField("desc_tipo_pista", T.StringType()),
    T.StructField("desc_tracado_pista", T.StringType()),
    T.StructField("desc_perfil_pista", T.StringType()),
    T.StructField("desc_carac_lindeira", T.StringType()),
    T.StructField("desc_elemento_estradal", T.StringType()),
    T.StructField("desc_local_ocorr_concessionaria", T.StringType()),
    T.StructField("desc_local_nivel1", T.StringType()),
    T.StructField("desc_local_nivel2", T.StringType()),
    T.StructField("ind_relatorio_concessionaria", T.IntegerType()),
    T.StructField("ind_fora_concessao", T.IntegerType()),
    T.StructField("ind_nao_localizado", T.IntegerType()),
    T.StructField("dt_atualizacao", T.TimestampNTZType()),
])

_ACCIDENT_TEXT = [
    "desc_class_acid_concessionaria", "desc_tipo_acid_concessionaria",
]
_ACCIDENT_TEXT_2 = [
    "desc_cond_meteorol_concessionaria", "desc_cond_meteorol_detalhe", "desc_cond_meteorol_detalhe2",
    "desc_cond_visibil_concessionaria", "desc_fator_externo",
    "desc_detalhe_nivel1", "desc_detalhe_nivel2", "desc_detalhe_nivel3",
    "desc_detalhe_nivel4", "desc_detalhe_nivel5", "desc_detalhe_nivel6",
    "desc_sequencia", "desc_sequencia_detalhe", "desc_operacional_momento", "desc_operacional_momento_detalhe",
    "desc_operacional_pos", "desc_operacional_pos_detalhe", "desc_pavimento", "desc_interferencia",
    "desc_interferencia_detalhe", "desc_polo_gerador",
]

ACCIDENT = T.StructType(
    [
        T.StructField("num_ocorrencia", T.LongType()),
        T.StructField("cod_concessionaria", T.IntegerType()),
        T.StructField("cod_status", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in _ACCIDENT_TEXT]
    + [T.StructField("cod_causa_provavel", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in _ACCIDENT_TEXT_2]
    + [
        T.StructField("ind_iluminacao", T.BooleanType()),
        T.StructField("dt_atualizacao", T.TimestampNTZType()),
    ]
)

VEHICLE = T.StructType([
    T.StructField("num_ocorrencia", T.LongType()),
    T.StructField("cod_concessionaria", T.IntegerType()),
    T.StructField("cod_status", T.StringType()),
    T.StructField("desc_grupo_veic_concessionaria", T.StringType()),
])

VICTIM = T.StructType([
    T.StructField("num_ocorrencia", T.LongType()),
    T.StructField("cod_concessionaria", T.IntegerType()),
    T.StructField("cod_status", T.StringType()),
    T.StructField("cod_situacao", T.IntegerType()),
])

KM_MARKER = T.StructType([
    T.StructField("rodovia", T.StringType()),
    T.StructField("km", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lote", T.StringType()),
])

ROAD_SEGMENT = T.StructType([
    T.StructField("rodovia", T.StringType()),
    T.StructField("km_inicial", T.DoubleType()),
    T.StructField("km_final", T.DoubleType()),
    T.StructField("municipio", T.StringType()),
    T.StructField("jurisdicao", T.StringType()),
    T.StructField("regional_der", T.StringType()),
    T.StructField("reg_adm_sp", T.StringType()),
    T.StructField("administracao", T.StringType()),
    T.StructField("lote", T.StringType()),
    T.StructField("extensao", T.DoubleType()),
])

RECODE_ENTRY = T.StructType([
    T.StructField("dominio", T.StringType()),
    T.StructField("valor_origem", T.StringType()),
    T.StructField("valor_destino", T.StringType()),
])

SOURCE_SCHEMAS = {
    "occurrence": OCCURRENCE,
    "accident": ACCIDENT,
    "vehicle": VEHICLE,
    "victim": VICTIM,
    "km_marker": KM_MARKER,
    "road_segment": ROAD_SEGMENT,
    "recode_entry": RECODE_ENTRY,
}

# The 58 published columns of the curated accident table, in publication order.
CURATED_COLUMNS = [
    "ID_MITS", "ID_EXTENSAO", "DATA", "HORA", "CONCESSIONARIA", "NUMERO_OCORRENCIA", "RODOVIA", "KM", "RODOVIA_KM",
    "SENTIDO", "LATITUDE", "LONGITUDE", "CATEGORIA", "CLASSE", "SUBCLASSE", "CAUSA_PROVAVEL", "VITIMA_ILESA",
    "VITIMA_LEVE", "VITIMA_MODERADA", "VITIMA_GRAVE", "VITIMA_FATAL", "VITIMAS_SEM_INFO", "FERIDOS",
    "VEICULOS_ENVOLVIDOS", "MUNICIPIO", "REGIAO_ADMINISTRATIVA", "REGIONAL_DER", "JURISDICAO", "FATOR_EXTERNO",
    "DETALHE_NIVEL_1", "DETALHE_NIVEL_2", "DETALHE_NIVEL_3", "DETALHE_NIVEL_4", "DETALHE_NIVEL_5", "DETALHE_NIVEL_6",
    "OPERACIONAL_POS", "OPERACIONAL_POS_DETALHE", "SEQUENCIA", "SEQUENCIA_DETALHE", "OPERACIONAL_MOMENTO",
    "OPERACIONAL_MOMENTO_DETALHE", "VISIBILIDADE", "CONDICAO_METERIOLOGICA", "CONDICAO_METERIOLOGICA_DETALHE",
    "CONDICAO_METERIOLOGICA_DETALHE_2", "PAVIMENTO", "INTERFERENCIA", "INTERFERENCIA_DETALHE", "POLO_GERADOR",
    "ILUMINACAO", "TIPO_PISTA", "TRACADO_PISTA", "PERFIL_PISTA", "CARACTERISTICA_LINDEIRA", "ELEMENTO_ESTRADAL",
    "LOCAL_OCORRENCIA", "LOCAL_NIVEL_1", "LOCAL_NIVEL_2",
]

# The 24 columns of the yearly open-data CSV, in file order.
OPEN_DATA_COLUMNS = [
    "DATA", "HORA", "CONCESSIONARIA", "RODOVIA", "KM", "SENTIDO", "LATITUDE", "LONGITUDE", "CLASSE", "SUBCLASSE",
    "CAUSA_PROVAVEL", "VITIMA_ILESA", "VITIMA_LEVE", "VITIMA_MODERADA", "VITIMA_GRAVE", "VITIMA_FATAL",
    "VITIMAS_SEM_INFO", "VEICULOS_ENVOLVIDOS", "VISIBILIDADE", "CONDICAO_METERIOLOGICA", "MUNICIPIO",
    "REGIAO_ADMINISTRATIVA", "REGIONAL_DER", "JURISDICAO",
]

# Victim counts left out of the analytics Parquet.
ANALYTICS_DROPPED = ["VITIMA_LEVE", "VITIMA_MODERADA", "VITIMA_GRAVE", "VITIMAS_SEM_INFO"]
