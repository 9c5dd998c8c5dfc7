from pyspark.sql import functions as F
from tidemark.plans import holdings
from tidemark.plans.sql import load
from tidemark.sources.reports import parse_reports


def test_report_parsing_edge_cases(spark):
    # made-up report files: CRLF, no final newline, a UTF-8 file read as Latin-1, blank lines
    title = "Composição diária IRAA - 01/02/2024"
    header = "Código;Ação;Tipo;Qtde. Teórica;Part. (%)"
    body = ["AAAA3 ;ÁGUA SA;ON;1.234.567;10,500;", "BBBB4;BETA;PN;89;0,125;"]
    footer = ["Quantidade Teórica Total;;;1.234.656;100,000;", "Redutor;;;1,0;;"]
    crlf = ("\r\n".join([title, header] + body + footer)).encode("latin-1")
    lf_utf8 = ("\n".join([title, header, "", body[1]] + footer) + "\n\n").encode("utf-8")
    files = spark.createDataFrame(
        [("landing/reports/IRAA_01-02-24.csv", crlf), ("landing/reports/retry/IRBB_31-12-99.csv", lf_utf8)],
        "path string, content binary",
    )
    rows = parse_reports(files).orderBy("path", "Codigo").collect()
    assert len(rows) == 3
    a, b, c = rows
    assert a["Codigo"] == "AAAA3 " and a["Acao"] == "ÁGUA SA" and a["Qtde_Teorica"] == 1234567.0
    assert a["Part"] == 10.5 and a["index_code"] == "IRAA" and str(a["Data"]) == "2024-02-01 00:00:00"
    assert c["index_code"] == "IRBB" and str(c["Data"]) == "1999-12-31 00:00:00"
    assert c["Part"] == 0.125


def test_summary_tiers_and_nulls(spark):
    rows = spark.createDataFrame(
        [
            ("A", 10.0, 1.5, "2024-12-30"),
            ("A", None, 0.5, "2024-12-31"),
            ("B", 5.0, 1.0, "2024-12-01"),
            ("C", 1.0, None, "2024-01-01"),
            ("D", 1.0, 0.499, "2024-01-01"),
        ],
        "Codigo string, Qtde_Teorica double, Part double, d string",
    ).withColumn("Data", F.to_timestamp_ntz("d"))
    out = {r["Codigo"]: r for r in holdings.summarise_holdings(rows, "2025-01-02").collect()}
    assert out["A"]["Media_Part"] == 1.0 and out["A"]["Nivel_Participacao"] == "Moderada"
    assert out["A"]["Total_Qtde_Teorica"] == 10.0 and out["A"]["Frequencia_Transacoes"] == 2
    assert out["A"]["Dias_Desde_Ultima_Transacao"] == 2
    assert out["B"]["Nivel_Participacao"] == "Moderada"
    assert out["C"]["Media_Part"] is None and out["C"]["Nivel_Participacao"] == "Baixa"
    assert out["D"]["Nivel_Participacao"] == "Baixa"
    assert out["D"]["Data_Processamento"] == "20250102"
