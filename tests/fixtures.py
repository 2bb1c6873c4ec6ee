"""Small extracts with known answers. Every row is made up for the tests."""

from __future__ import annotations

import os
import tempfile

ACCOMMODATIONS_CSV = """territorio_en,territorio_es,territorio_code,time_period_code,pais_residencia_en,pais_residencia_code,tipo_alojamiento_en,tipo_alojamiento_code,medidas_code,obs_value,notas_observacion
North,Norte,T1,2019-Q1,Germany,DE,,HOTEL_ESTRELLAS_5,M0,100,label from code list
North,Norte,T1,2019-Q1,Germany,DE,,HOTEL_ESTRELLAS_5,M1,20.9,truncated and summed with the row above
North,Norte,T1,2019-Q2,Germany,DE,Flat,APARTAMENTO_VILLA,M0,50,"source label wins, ""quoted""
over two lines"
North,Norte,T1,2020-Q4,"Korea, Republic of",KR,,CAMPING,M0,30,unknown code
North,Norte,T1,2019-Q1,Germany,DE,,_T,M0,120,type total
North,Norte,T1,2019-Q1,Total,_T,,HOTEL_ESTRELLAS_5,M0,120,country total
North,Norte,T1,2019,Germany,DE,,HOTEL_ESTRELLAS_5,M0,120,annual
North,Norte,T1,2019-Q3,Germany,DE,,_O,M0,,empty measure
North,Norte,T1,2019-Q3,Germany,DE,,VIVIENDA_GRATUITA,M0,..,unparsable measure
North,Norte,T1,2019-Q3,,,,_O,M0,7,null country code
North,Norte,T1,2019-Q5,Germany,DE,,_O,M0,9,bad quarter
North,Norte,T1,2019-M01,Germany,DE,,_O,M0,4,bad period
"""

AGE_SEX_CSV = """territorio_en,territorio_code,time_period_code,pais_residencia_en,pais_residencia_code,sexo_en,sexo_code,edad_en,edad_code,medidas_code,obs_value
North,T1,2019-Q1,Germany,DE,Female,F,,Y16T44,M0,80
North,T1,2019-Q1,Germany,DE,Male,M,,Y16T44,M0,20
North,T1,2019-Q1,Germany,DE,Female,F,,Y_GE44,M0,200
North,T1,2020-Q1,Germany,DE,Female,F,,Y16T44,M0,40
North,T1,2020-Q1,Germany,DE,Female,F,,Y_GE44,M0,30
North,T1,2022-Q1,Germany,DE,Female,F,,Y16T44,M0,90
North,T1,2019-Q1,Germany,DE,Total,_T,,Y16T44,M0,100
North,T1,2019-Q1,Germany,DE,Female,F,,_T,M0,280
North,T1,2019-Q1,Total,_T,Female,F,,Y16T44,M0,80
North,T1,2019,Germany,DE,Female,F,,Y16T44,M0,80
"""

REVENUE_CSV = """territorio_en,territorio_code,time_period_code,pais_residencia_en,pais_residencia_code,nivel_ingresos_en,nivel_ingresos_code,medidas_code,obs_value
North,T1,2019-Q1,Germany,DE,Low,L1,TURISTAS,10
North,T1,2019-Q1,Germany,DE,,L2,TURISTAS,15
North,T1,2019-Q1,Germany,DE,Total,_T,TURISTAS,25
North,T1,2019,Germany,DE,Low,L1,TURISTAS,10
North,T1,2019-Q2,Germany,DE,Low,L1,TURISTAS,
"""

EXTRACTS = {
    "tourist_accommodations": ACCOMMODATIONS_CSV,
    "tourist_age_sex": AGE_SEX_CSV,
    "tourist_revenue": REVENUE_CSV,
}


def write_extracts(root: str | None = None) -> dict[str, str]:
    """Write the three extracts, one folder each; returns name -> folder."""
    root = root or tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = {}
    for name, text in EXTRACTS.items():
        folder = os.path.join(root, name)
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as handle:
            handle.write(text)
        paths[name] = folder
    return paths
