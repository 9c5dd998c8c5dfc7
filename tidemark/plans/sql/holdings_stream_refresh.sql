-- Holdings summary after every report file has arrived through the stream (equals the batch summary).
WITH rows AS (
    WITH files AS (
        SELECT path,
               array_to_string(list_transform(range(0, octet_length(content)::BIGINT),
                   lambda i: chr(('0x' || substr(hex(content), (2 * i + 1)::BIGINT, 2))::INTEGER)), '') AS txt
        FROM index_reports
    ), kept AS (
        SELECT path,
               list_filter(list_transform(string_split(txt, chr(10)), lambda x: regexp_replace(x, chr(13) || '$', '')),
                           lambda x: trim(x) <> '') AS ls
        FROM files
    ), data AS (
        SELECT path, unnest(ls[3:len(ls) - 2]) AS line FROM kept
    ), parts AS (
        SELECT path, regexp_extract(path, '([^/]*)$', 1) AS fname, string_split(line, ';') AS p FROM data
    )
    SELECT path,
           regexp_extract(fname, '^([^_]*)_', 1) AS index_code,
           make_timestamp(
               CASE WHEN regexp_extract(fname, '^[^_]*_(\d{2})-(\d{2})-(\d{2})', 3)::INTEGER < 69
                    THEN 2000 ELSE 1900 END + regexp_extract(fname, '^[^_]*_(\d{2})-(\d{2})-(\d{2})', 3)::INTEGER,
               regexp_extract(fname, '^[^_]*_(\d{2})-(\d{2})-(\d{2})', 2)::INTEGER,
               regexp_extract(fname, '^[^_]*_(\d{2})-(\d{2})-(\d{2})', 1)::INTEGER, 0, 0, 0) AS "Data",
           p[1] AS "Codigo",
           p[2] AS "Acao",
           p[3] AS "Tipo",
           TRY_CAST(replace(p[4], '.', '') AS DOUBLE) AS "Qtde_Teorica",
           TRY_CAST(replace(p[5], ',', '.') AS DOUBLE) AS "Part"
    FROM parts
), agg AS (
    SELECT "Codigo",
           sum("Qtde_Teorica") AS total_q,
           sum(CAST("Part" AS DECIMAL(20, 3))) AS part_sum,
           count("Part") AS part_n,
           count(*) AS n,
           max("Data") AS last_d
    FROM rows
    GROUP BY "Codigo"
), m AS (
    SELECT *, CASE WHEN part_n > 0 THEN CAST(part_sum AS DOUBLE) / part_n END AS mean_part FROM agg
)
SELECT "Codigo",
       total_q AS "Total_Qtde_Teorica",
       mean_part AS "Media_Part",
       n AS "Frequencia_Transacoes",
       CASE WHEN mean_part > 1 THEN 'Alta'
            WHEN mean_part >= 0.5 AND mean_part <= 1 THEN 'Moderada'
            ELSE 'Baixa' END AS "Nivel_Participacao",
       last_d AS "Ultima_Data",
       CAST(date_diff('day', CAST(last_d AS DATE), DATE '2025-01-02') AS INTEGER) AS "Dias_Desde_Ultima_Transacao",
       '20250102' AS "Data_Processamento"
FROM m
