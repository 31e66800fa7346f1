"""School records: masking, headcounts, attendance, movements and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.tables import read_source

REFERENCE_DATE = dt.date(2023, 4, 1)
CHRONIC_ABSENCE_BELOW = 75.0
# Movement types in the order that breaks ties between movements of one date.
MOVEMENT_ORDER = ("Matrícula", "Remanejamento", "Transferência", "Abandono")


def mask_personal(df: DataFrame) -> DataFrame:
    """Mask enrolment number, name and tax number; lengths are kept, NULL stays NULL.

    ``matricula`` keeps its first four characters and the rest become 9s (at
    least one); ``nome`` becomes Xs; ``cpf`` becomes 9s. Each value depends
    only on its own row.
    """
    mat, nome, cpf = F.col("matricula"), F.col("nome"), F.col("cpf")
    masked = {
        "matricula": F.when(mat.isNotNull(), F.concat(
            F.substring(mat, 1, 4), F.repeat(F.lit("9"), F.greatest(F.length(mat) - 4, F.lit(1))))),
        "nome": F.when(nome.isNotNull(), F.repeat(F.lit("X"), F.greatest(F.length(nome), F.lit(1)))),
        "cpf": F.when(cpf.isNotNull(), F.repeat(F.lit("9"), F.greatest(F.length(cpf), F.lit(1)))),
    }
    return df.select(*[masked[c].alias(c) if c in masked else F.col(c) for c in df.columns])


def mask_student_columns(spark: SparkSession, src_dir: str) -> DataFrame:
    """Student movements with enrolment number, name and tax number masked."""
    return mask_personal(read_source(spark, src_dir, "movimentacao_aluno"))


def current_movements(movements: DataFrame) -> DataFrame:
    """Each student's latest movement; same-date ties go to the later type in
    ``MOVEMENT_ORDER``."""
    rank = F.array_position(F.array(*[F.lit(t) for t in MOVEMENT_ORDER]), F.col("tipo_movimentacao"))
    rest = [c for c in movements.columns if c != "id_aluno"]
    best = F.max(F.struct(F.col("data_movimentacao").alias("_d"), rank.alias("_r"),
                          F.struct(*rest).alias("_row")))
    return (movements.groupBy("id_aluno").agg(best.alias("_b"))
            .select("id_aluno", "_b._row.*"))


def class_headcounts(spark: SparkSession, src_dir: str) -> DataFrame:
    """Enrolled students per class by sex and disability, from current placements."""
    cur = current_movements(read_source(spark, src_dir, "movimentacao_aluno"))
    enrolled = cur.where(F.col("tipo_movimentacao") != "Abandono")
    return enrolled.groupBy("id_turma").agg(
        F.count(F.lit(1)).alias("alunos"),
        F.count_if(F.col("sexo") == "M").alias("masculino"),
        F.count_if(F.col("sexo") == "F").alias("feminino"),
        F.count_if(F.col("sexo").isNull()).alias("sexo_nulo"),
        F.count_if(F.col("deficiencia") == F.lit(True)).alias("com_deficiencia"))


def student_months(attendance: DataFrame) -> DataFrame:
    """Per student and month: summed subject absences and percent of days attended.

    Repeated rows count once and subjects are told apart by ``id_disciplina``
    (spelling variants of the subject name are the same subject). The month's
    school days and global absences are the greatest value among its rows,
    which the source does not always report identically on every subject row.
    """
    per_subject = attendance.groupBy("id_aluno", "data_inicio", "id_disciplina").agg(
        F.max("faltas_disciplina").alias("_fd"), F.max("dias_letivos").alias("_dl"),
        F.max("faltas_global").alias("_fg"), F.max("id_escola").alias("_esc"))
    months = per_subject.groupBy("id_aluno", "data_inicio").agg(
        F.sum("_fd").alias("faltas_disciplinas"), F.max("_dl").alias("dias_letivos"),
        F.max("_fg").alias("faltas_global"), F.max("_esc").alias("id_escola"))
    dias, faltas = F.col("dias_letivos"), F.col("faltas_global")
    perc = F.when(faltas.isNotNull() & (dias != 0), 100.0 * (dias - faltas) / dias)
    return months.withColumn("perc_presenca", perc)


def attendance_summary(spark: SparkSession, src_dir: str) -> DataFrame:
    """Absences and percent of school days attended per student and month."""
    return student_months(read_source(spark, src_dir, "frequencia")).select(
        "id_aluno", "data_inicio", "faltas_disciplinas", "dias_letivos", "faltas_global",
        "perc_presenca")


def chronic_absence(spark: SparkSession, src_dir: str,
                    below: float = CHRONIC_ABSENCE_BELOW) -> DataFrame:
    """Students attending fewer than ``below`` percent of school days over the period."""
    freq = read_source(spark, src_dir, "frequencia")
    months = student_months(freq).where(F.col("faltas_global").isNotNull())
    school = freq.groupBy("id_aluno").agg(F.max("id_escola").alias("id_escola"))
    per_student = months.groupBy("id_aluno").agg(F.sum("dias_letivos").alias("dias"),
                                                 F.sum("faltas_global").alias("faltas"))
    perc = F.when(F.col("dias") != 0, 100.0 * (F.col("dias") - F.col("faltas")) / F.col("dias"))
    return (per_student.withColumn("perc_presenca", perc).where(F.col("perc_presenca") < below)
            .join(school, "id_aluno", "left")
            .select("id_aluno", "id_escola", "dias", "faltas", "perc_presenca"))


def attendance_by_school_month(spark: SparkSession, src_dir: str,
                               below: float = CHRONIC_ABSENCE_BELOW) -> DataFrame:
    """Mean attendance and students below the threshold per school and month."""
    months = student_months(read_source(spark, src_dir, "frequencia"))
    p = F.col("perc_presenca")
    return months.groupBy("id_escola", "data_inicio").agg(
        F.count(p).alias("alunos"), F.avg(p).alias("media_presenca"),
        F.count_if(p < below).alias("abaixo_75"))


def movement_sequence(spark: SparkSession, src_dir: str) -> DataFrame:
    """Count, first and last date, transfers and latest type of each student's movements."""
    rows = read_source(spark, src_dir, "movimentacao_aluno").distinct()
    last = F.max(F.struct("data_movimentacao", "tipo_movimentacao"))
    return rows.groupBy("id_aluno").agg(
        F.count(F.lit(1)).alias("movimentos"),
        F.min("data_movimentacao").alias("primeira_data"),
        F.max("data_movimentacao").alias("ultima_data"),
        F.count_if(F.col("tipo_movimentacao") == "Transferência").alias("transferencias"),
        last.alias("_l")).select("id_aluno", "movimentos", "primeira_data", "ultima_data",
                                 "transferencias", F.col("_l.tipo_movimentacao").alias("ultimo_tipo"))


def ages(students: DataFrame, reference: dt.date = REFERENCE_DATE) -> DataFrame:
    """Completed years on ``reference`` and on 31 December of its year.

    A 29 February birthday completes its year on 1 March in other years.
    """
    ref = F.lit(reference.isoformat()).cast("date")
    b = F.col("data_nascimento")
    before = (F.month(ref) < F.month(b)) | ((F.month(ref) == F.month(b)) & (F.dayofmonth(ref) < F.dayofmonth(b)))
    idade = F.year(ref) - F.year(b) - F.when(before, 1).otherwise(0)
    return students.select("id_aluno", "data_nascimento", idade.cast("bigint").alias("idade"),
                           (F.lit(reference.year) - F.year(b)).cast("bigint").alias("idade_fim_ano"))


def student_ages(spark: SparkSession, src_dir: str) -> DataFrame:
    """Each student's age on the reference date and on 31 December of its year."""
    mov = read_source(spark, src_dir, "movimentacao_aluno", ["id_aluno", "data_nascimento"])
    births = mov.groupBy("id_aluno").agg(F.max("data_nascimento").alias("data_nascimento"))
    return ages(births)


# Check SQL (DuckDB) of the queries above, over the source tables as views.

_STUDENT_MONTHS_CTE = """
subj AS (SELECT id_aluno, data_inicio, id_disciplina, max(faltas_disciplina) AS fd, max(dias_letivos) AS dl,
           max(faltas_global) AS fg, max(id_escola) AS esc FROM frequencia GROUP BY 1, 2, 3),
months AS (SELECT id_aluno, data_inicio, sum(fd) AS faltas_disciplinas, max(dl) AS dias_letivos,
             max(fg) AS faltas_global, max(esc) AS id_escola FROM subj GROUP BY 1, 2),
sm AS (SELECT *, CASE WHEN faltas_global IS NOT NULL AND dias_letivos <> 0
                      THEN 100.0 * (dias_letivos - faltas_global) / dias_letivos END AS perc_presenca FROM months)"""

ATTENDANCE_SUMMARY_SQL = f"""
WITH {_STUDENT_MONTHS_CTE}
SELECT id_aluno, data_inicio, faltas_disciplinas, dias_letivos, faltas_global, perc_presenca FROM sm
"""

CHRONIC_ABSENCE_SQL = f"""
WITH {_STUDENT_MONTHS_CTE},
st AS (SELECT id_aluno, sum(dias_letivos) AS dias, sum(faltas_global) AS faltas FROM sm
       WHERE faltas_global IS NOT NULL GROUP BY 1),
esc AS (SELECT id_aluno, max(id_escola) AS id_escola FROM frequencia GROUP BY 1)
SELECT st.id_aluno, esc.id_escola, dias, faltas, 100.0 * (dias - faltas) / dias AS perc_presenca
FROM st JOIN esc USING (id_aluno) WHERE dias <> 0 AND 100.0 * (dias - faltas) / dias < 75
"""

ATTENDANCE_BY_SCHOOL_SQL = f"""
WITH {_STUDENT_MONTHS_CTE}
SELECT id_escola, data_inicio, count(perc_presenca) AS alunos, avg(perc_presenca) AS media_presenca,
       count(*) FILTER (WHERE perc_presenca < 75) AS abaixo_75
FROM sm GROUP BY 1, 2
"""

CLASS_HEADCOUNTS_SQL = """
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_aluno ORDER BY data_movimentacao DESC,
    list_position(['Matrícula', 'Remanejamento', 'Transferência', 'Abandono'], tipo_movimentacao) DESC NULLS LAST) AS rn
  FROM movimentacao_aluno) WHERE rn = 1)
SELECT id_turma, count(*) AS alunos, count(*) FILTER (WHERE sexo = 'M') AS masculino,
       count(*) FILTER (WHERE sexo = 'F') AS feminino, count(*) FILTER (WHERE sexo IS NULL) AS sexo_nulo,
       count(*) FILTER (WHERE deficiencia) AS com_deficiencia
FROM cur WHERE tipo_movimentacao <> 'Abandono' GROUP BY 1
"""

MOVEMENT_SEQUENCE_SQL = """
WITH r AS (SELECT DISTINCT * FROM movimentacao_aluno)
SELECT id_aluno, count(*) AS movimentos, min(data_movimentacao) AS primeira_data,
       max(data_movimentacao) AS ultima_data,
       count(*) FILTER (WHERE tipo_movimentacao = 'Transferência') AS transferencias
FROM r GROUP BY 1
"""

STUDENT_AGES_SQL = """
WITH b AS (SELECT id_aluno, max(data_nascimento) AS data_nascimento FROM movimentacao_aluno GROUP BY 1)
SELECT id_aluno, data_nascimento,
  2023 - year(data_nascimento) - CASE WHEN (4, 1) < (month(data_nascimento), day(data_nascimento))
                                       THEN 1 ELSE 0 END AS idade,
  2023 - year(data_nascimento) AS idade_fim_ano
FROM b
"""
