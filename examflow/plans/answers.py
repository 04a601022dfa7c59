"""Answer analyses: how answers change, how options are chosen, how well
questions tell strong from weak students, attempt scores, the one-line attempt
summary and the nested funnel of stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examflow.plans.activity import attempt_activity
from examflow.plans.base import (
    ANSWER_KEY_SQL,
    ATTEMPT_TIMES_SQL,
    FINAL_ANSWERS_SQL,
    PAIR,
    TEST_DEFINITIONS_SQL,
    TRIPLE,
    VISITS_SQL,
    answer_key,
    assigned_pairs,
    final_answers,
    key_flags,
    question_counts,
    test_definitions,
    test_questions,
    visits,
)
from examflow.plans.sessions import EXPIRED_SESSION_SUBMISSIONS_SQL, expired_session_submissions
from examflow.sources.tables import Tables


def answer_revisions(answer: DataFrame, question: DataFrame, choice: DataFrame) -> DataFrame:
    """Per (test, student, question): submissions, distinct choices, first and final choice and correctness."""
    events = (answer.where(F.col("test_id").isNotNull() & F.col("student_id").isNotNull()
                           & F.col("question_id").isNotNull() & F.col("choice_id").isNotNull()
                           & F.col("answer_timestamp").isNotNull())
              .select(*TRIPLE, "choice_id", "answer_timestamp").distinct()
              .join(key_flags(answer_key(question, choice)), ["question_id", "choice_id"], "left")
              .withColumn("is_key", F.coalesce(F.col("is_key"), F.lit(False))))
    # earliest: least time then least choice; latest: greatest time then greatest choice
    first = F.min(F.struct("answer_timestamp", "choice_id", "is_key"))
    final = F.max(F.struct("answer_timestamp", "choice_id", "is_key"))
    per = events.groupBy(*TRIPLE).agg(
        F.count("*").cast("bigint").alias("submissions"),
        F.count_distinct("choice_id").cast("bigint").alias("distinct_choices"),
        first.alias("f"), final.alias("l"))
    return per.select(*TRIPLE, "submissions", "distinct_choices",
                      F.col("f.choice_id").alias("first_choice_id"), F.col("l.choice_id").alias("final_choice_id"),
                      (F.col("f.choice_id") != F.col("l.choice_id")).alias("changed"),
                      F.col("f.is_key").alias("first_correct"), F.col("l.is_key").alias("final_correct"))


def choice_distribution(question: DataFrame, choice: DataFrame, answer: DataFrame) -> DataFrame:
    """How often each option was finally chosen, its share of the question's answers and correctness."""
    picks = final_answers(answer).groupBy("question_id", "choice_id").agg(F.count("*").alias("picks"))
    offered = (choice.where(F.col("question_id").isNotNull()).select("question_id", "choice_id").distinct()
               .withColumn("picks", F.lit(0).cast("bigint")))
    pairs = offered.unionByName(picks).groupBy("question_id", "choice_id").agg(F.sum("picks").alias("picks"))
    total = F.sum("picks").over(Window.partitionBy("question_id"))
    return (pairs.join(key_flags(answer_key(question, choice)), ["question_id", "choice_id"], "left")
            .select("question_id", "choice_id", F.col("picks").cast("bigint").alias("picks"),
                    F.when(total > 0, F.col("picks") / total).alias("share"),
                    F.coalesce(F.col("is_key"), F.lit(False)).alias("is_correct")))


def item_analysis(question: DataFrame, choice: DataFrame, answer: DataFrame) -> DataFrame:
    """Per test and question with a key: answers, share correct, and discrimination.

    Discrimination is the correlation between answering the question correctly and the number of other
    questions of the test that the student answered correctly. Near zero, the question does not tell strong
    from weak students; below zero, its key may be wrong. It is NULL where either figure never varies. The
    sums behind it are exact, so it does not depend on the order of the rows.
    """
    key = answer_key(question, choice)
    items = test_questions(question).join(key, "question_id", "left_semi")
    right = F.coalesce(F.col("is_key"), F.lit(False)).cast("bigint")
    scored = (final_answers(answer).join(items, ["test_id", "question_id"], "left_semi")
              .join(key_flags(key), ["question_id", "choice_id"], "left").select(*TRIPLE, right.alias("x"))
              .withColumn("y", F.sum("x").over(Window.partitionBy(*PAIR)) - F.col("x")))
    sums = scored.groupBy("test_id", "question_id").agg(
        F.count("*").alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"),
        F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("y") * F.col("y")).alias("yy"))

    def spread(ab, a, b):
        n, ab, a, b = (F.col(c).cast("decimal(19,0)") for c in ("n", ab, a, b))
        return (n * ab - a * b).cast("double")
    varying = spread("x", "x", "x") * spread("yy", "y", "y")  # x is 0 or 1, so it is its own square
    return items.join(sums, ["test_id", "question_id"], "left").select(
        "test_id", "question_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("answers"),
        (F.col("x") / F.col("n")).alias("correct_share"),
        F.when(varying > 0, spread("xy", "x", "y") / F.sqrt(varying)).alias("discrimination"))


def attempt_scores(answer: DataFrame, question: DataFrame, choice: DataFrame) -> DataFrame:
    """Per attempt with standing answers: answered and correct questions of the test, and the score."""
    tq = test_questions(question).withColumn("in_test", F.lit(True))
    scored = (final_answers(answer).select(*TRIPLE, "choice_id")
              .join(tq, ["test_id", "question_id"], "left")
              .join(key_flags(answer_key(question, choice)), ["question_id", "choice_id"], "left"))
    in_test = F.coalesce(F.col("in_test"), F.lit(False))
    per = scored.groupBy(*PAIR).agg(
        F.count_if(in_test).cast("bigint").alias("answered"),
        F.count_if(in_test & F.coalesce(F.col("is_key"), F.lit(False))).cast("bigint").alias("correct"))
    return (per.join(question_counts(question), "test_id", "left")
            .select(*PAIR, F.coalesce(F.col("questions"), F.lit(0)).cast("bigint").alias("questions"),
                    "answered", "correct",
                    F.when(F.col("questions") > 0, F.lit(100.0) * F.col("correct") / F.col("questions"))
                    .alias("score_pct")))


def attempt_summary(test: DataFrame, test_assignment: DataFrame, question: DataFrame, choice: DataFrame,
                    answer: DataFrame, session_log: DataFrame, user_session_log: DataFrame) -> DataFrame:
    """One line per assigned (test, student): submission, timing, visits, score, overtime, logins, late actions.

    Every part is aggregated to the (test, student) grain before the joins, so
    each join meets one row per attempt on each side.
    """
    v = visits(session_log)
    pairs = assigned_pairs(test_assignment).select(*PAIR, "submission_date")
    scores = attempt_scores(answer, question, choice).select(*PAIR, "answered", "correct", "score_pct")
    login_counts = (user_session_log.where(F.col("test_id").isNotNull())
                    .groupBy(*PAIR).agg(F.count_distinct("session_timestamp").alias("logins")))
    late = (expired_session_submissions(answer, test_assignment, user_session_log)
            .where(F.col("label").isin("late_within_15m", "late_beyond_15m"))
            .groupBy(*PAIR).agg(F.count("*").alias("late_actions")))
    deadlines = test_definitions(test).select("test_id", "deadline")

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return (pairs.join(attempt_activity(v), PAIR, "left").join(scores, PAIR, "left")
            .join(login_counts, PAIR, "left").join(late, PAIR, "left").join(deadlines, "test_id", "left")
            .select(*PAIR, "submission_date", "test_start_time", "test_end_time", "total_time_taken_in_hrs",
                    zero("visits").alias("visits"), zero("questions_visited").alias("questions_visited"),
                    zero("answered").alias("answered"), zero("correct").alias("correct"), "score_pct",
                    F.coalesce(F.col("total_time_taken_in_hrs") > F.col("deadline"), F.lit(False)).alias("overtime"),
                    zero("logins").alias("logins"), zero("late_actions").alias("late_actions")))


FUNNEL_STAGES = ("enrolled", "started", "answered_one", "answered_all", "submitted")


def funnel_stages(test_assignment: DataFrame, question: DataFrame, answer: DataFrame, v: DataFrame) -> DataFrame:
    """Per assigned test: nested student counts per stage and the conversion from the stage before.

    Each pair is reduced to a few attributes and folded into counts per
    (test, attributes) before meeting the per-test question count.
    """
    started = v.select(*PAIR).distinct().withColumn("started", F.lit(True))
    answered = (final_answers(answer).select(*TRIPLE)
                .join(test_questions(question), ["test_id", "question_id"], "left_semi")
                .groupBy(*PAIR).agg(F.count("*").alias("n_answered")))
    pairs = (assigned_pairs(test_assignment).select(*PAIR, "submitted")
             .join(started, PAIR, "left").join(answered, PAIR, "left")
             .groupBy("test_id", F.coalesce(F.col("started"), F.lit(False)).alias("started"),
                      F.coalesce(F.col("n_answered"), F.lit(0)).alias("n_answered"), "submitted")
             .agg(F.count("*").alias("n")))
    with_q = pairs.join(question_counts(question), "test_id", "left").withColumn(
        "questions", F.coalesce(F.col("questions"), F.lit(0)))
    s1 = F.lit(True)
    s2 = F.col("started")
    s3 = s2 & (F.col("n_answered") >= 1)
    s4 = s3 & (F.col("questions") > 0) & (F.col("n_answered") == F.col("questions"))
    s5 = s4 & F.col("submitted")
    counts = with_q.groupBy("test_id").agg(*[
        F.sum(F.when(cond, F.col("n")).otherwise(0)).cast("bigint").alias(name)
        for name, cond in zip(FUNNEL_STAGES, (s1, s2, s3, s4, s5))])
    rows = []
    for i, name in enumerate(FUNNEL_STAGES):
        prev = FUNNEL_STAGES[i - 1] if i else None
        conversion = (F.when(F.col(prev) > 0, F.col(name) / F.col(prev)) if prev
                      else F.lit(None).cast("double"))
        rows.append(F.struct(F.lit(name).alias("stage"), F.lit(i + 1).alias("stage_order"),
                             F.col(name).alias("students"), conversion.alias("conversion")))
    return counts.select("test_id", F.inline(F.array(*rows)))


def answer_copying_pairs(answer: DataFrame, question: DataFrame, choice: DataFrame, minutes: int = 5, least: int = 3) -> DataFrame:
    """Pairs of students with ``least`` or more equal wrong answers to a test, given at most ``minutes`` apart.

    Answers meet only where test, question, choice and time slot agree. The later answer of a pair looks for the earlier
    one, in its own slot and the one before, so every match is found once; matches are counted before they are shuffled.
    What two students got wrong in all is compared for the pairs found, as one list of questions per attempt.
    """
    key = answer_key(question, choice)
    wrong = (final_answers(answer).join(key.select("question_id").distinct(), "question_id", "left_semi")
             .join(key_flags(key), ["question_id", "choice_id"], "left_anti")
             .select(*TRIPLE, "choice_id", F.unix_micros("answer_timestamp").alias("at")))
    span = minutes * 60_000_000
    slot = F.floor(F.col("at") / span)
    same = ["test_id", "question_id", "choice_id", "slot"]
    later = wrong.select("test_id", "question_id", "choice_id", slot.alias("slot"), "student_id", "at")
    earlier = wrong.select("test_id", "question_id", "choice_id", F.explode(F.array(slot, slot + 1)).alias("slot"),
                           F.col("student_id").alias("other"), F.col("at").alias("other_at"))
    met = later.join(earlier, same).where((F.col("at") - F.col("other_at")).between(0, span)
                                          & ((F.col("at") > F.col("other_at")) | (F.col("student_id") < F.col("other"))))
    pairs = (met.groupBy("test_id", F.least("student_id", "other").alias("student_a"), F.greatest("student_id", "other").alias("student_b"))
             .agg(F.count("*").alias("same_wrong")).where(F.col("same_wrong") >= least))
    questions = wrong.groupBy(*PAIR).agg(F.collect_set("question_id").alias("wrong"))
    of = lambda student: questions.select("test_id", F.col("student_id").alias(student), F.col("wrong").alias(f"wrong_{student}"))
    return (pairs.join(of("student_a"), ["test_id", "student_a"]).join(of("student_b"), ["test_id", "student_b"])
            .select("test_id", "student_a", "student_b", "same_wrong",
                    F.size(F.array_intersect("wrong_student_a", "wrong_student_b")).cast("bigint").alias("both_wrong")))


# ---- jobs: (spark, root) -> DataFrame -------------------------------------------------------------

def answer_revisions_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return answer_revisions(t.answer, t.question, t.choice)


def choice_distribution_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return choice_distribution(t.question, t.choice, t.answer)


def item_analysis_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return item_analysis(t.question, t.choice, t.answer)


def answer_copying_pairs_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return answer_copying_pairs(t.answer, t.question, t.choice)


def attempt_scores_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return attempt_scores(t.answer, t.question, t.choice)


def attempt_summary_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return attempt_summary(t.test, t.test_assignment, t.question, t.choice, t.answer, t.session_log,
                           t.user_session_log)


def funnel_stages_job(spark, root: str) -> DataFrame:
    t = Tables(spark, root)
    return funnel_stages(t.test_assignment, t.question, t.answer, visits(t.session_log))


# ---- expected results as DuckDB SQL, used by the tests ---------------------------------------------

ANSWER_REVISIONS_SQL = f"""
WITH e AS (SELECT DISTINCT test_id, student_id, question_id, choice_id, answer_timestamp FROM answer
           WHERE test_id IS NOT NULL AND student_id IS NOT NULL AND question_id IS NOT NULL
             AND choice_id IS NOT NULL AND answer_timestamp IS NOT NULL),
k AS ({ANSWER_KEY_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY test_id, student_id, question_id ORDER BY answer_timestamp, choice_id)
                  AS up,
             row_number() OVER (PARTITION BY test_id, student_id, question_id
                                ORDER BY answer_timestamp DESC, choice_id DESC) AS down FROM e),
g AS (SELECT test_id, student_id, question_id, count(*) AS submissions, count(DISTINCT choice_id) AS distinct_choices,
             max(CASE WHEN up = 1 THEN choice_id END) AS first_choice_id,
             max(CASE WHEN down = 1 THEN choice_id END) AS final_choice_id
      FROM r GROUP BY ALL)
SELECT g.*, first_choice_id <> final_choice_id AS changed,
       EXISTS (SELECT 1 FROM k WHERE k.question_id = g.question_id AND k.correct_choice_id = g.first_choice_id)
         AS first_correct,
       EXISTS (SELECT 1 FROM k WHERE k.question_id = g.question_id AND k.correct_choice_id = g.final_choice_id)
         AS final_correct
FROM g
"""

CHOICE_DISTRIBUTION_SQL = f"""
WITH a AS ({FINAL_ANSWERS_SQL}),
k AS ({ANSWER_KEY_SQL}),
p AS (SELECT DISTINCT question_id, choice_id FROM choice WHERE question_id IS NOT NULL
      UNION SELECT DISTINCT question_id, choice_id FROM a),
c AS (SELECT p.question_id, p.choice_id,
             (SELECT count(*) FROM a WHERE a.question_id = p.question_id AND a.choice_id = p.choice_id) AS picks,
             (SELECT count(*) FROM a WHERE a.question_id = p.question_id) AS total
      FROM p)
SELECT question_id, choice_id, picks, CASE WHEN total > 0 THEN picks::DOUBLE / total END AS share,
       EXISTS (SELECT 1 FROM k WHERE k.question_id = c.question_id AND k.correct_choice_id = c.choice_id) AS is_correct
FROM c
"""

ITEM_ANALYSIS_SQL = f"""
WITH a AS ({FINAL_ANSWERS_SQL}),
k AS ({ANSWER_KEY_SQL}),
i AS (SELECT DISTINCT test_id, question_id FROM question
      WHERE test_id IS NOT NULL AND question_id IN (SELECT question_id FROM k)),
x AS (SELECT a.test_id, a.student_id, a.question_id,
             CASE WHEN EXISTS (SELECT 1 FROM k WHERE k.question_id = a.question_id AND k.correct_choice_id = a.choice_id)
                  THEN 1 ELSE 0 END AS ok
      FROM a JOIN i USING (test_id, question_id)),
o AS (SELECT x.test_id, x.student_id, x.question_id, x.ok, coalesce(sum(other.ok), 0) AS rest
      FROM x LEFT JOIN x AS other ON other.test_id = x.test_id AND other.student_id = x.student_id
                                 AND other.question_id <> x.question_id
      GROUP BY ALL)
SELECT i.test_id, i.question_id, count(o.ok) AS answers, avg(o.ok) AS correct_share,
       CASE WHEN count(DISTINCT o.ok) > 1 AND count(DISTINCT o.rest) > 1 THEN corr(o.ok, o.rest) END AS discrimination
FROM i LEFT JOIN o USING (test_id, question_id) GROUP BY ALL
"""

ATTEMPT_SCORES_SQL = f"""
WITH a AS ({FINAL_ANSWERS_SQL}),
k AS ({ANSWER_KEY_SQL}),
tq AS (SELECT DISTINCT test_id, question_id FROM question WHERE test_id IS NOT NULL),
nq AS (SELECT test_id, count(*) AS questions FROM tq GROUP BY ALL),
x AS (SELECT a.test_id, a.student_id,
             EXISTS (SELECT 1 FROM tq WHERE tq.test_id = a.test_id AND tq.question_id = a.question_id) AS in_test,
             EXISTS (SELECT 1 FROM k WHERE k.question_id = a.question_id AND k.correct_choice_id = a.choice_id) AS ok
      FROM a),
g AS (SELECT test_id, student_id, count(*) FILTER (WHERE in_test) AS answered,
             count(*) FILTER (WHERE in_test AND ok) AS correct FROM x GROUP BY ALL)
SELECT g.test_id, g.student_id, coalesce(nq.questions, 0) AS questions, g.answered, g.correct,
       CASE WHEN nq.questions > 0 THEN 100.0 * g.correct / nq.questions END AS score_pct
FROM g LEFT JOIN nq USING (test_id)
"""

ATTEMPT_SUMMARY_SQL = f"""
WITH v AS ({VISITS_SQL}),
b AS ({ATTEMPT_TIMES_SQL}),
t AS ({TEST_DEFINITIONS_SQL}),
sc AS ({ATTEMPT_SCORES_SQL}),
e AS ({EXPIRED_SESSION_SUBMISSIONS_SQL}),
p AS (SELECT test_id, student_id, max(submission_date) AS submission_date FROM test_assignment GROUP BY ALL)
SELECT p.test_id, p.student_id, p.submission_date, b.test_start_time, b.test_end_time, b.total_time_taken_in_hrs,
       (SELECT count(*) FROM v WHERE v.test_id = p.test_id AND v.student_id = p.student_id) AS visits,
       (SELECT count(DISTINCT question_id) FROM v WHERE v.test_id = p.test_id AND v.student_id = p.student_id)
         AS questions_visited,
       coalesce(sc.answered, 0) AS answered, coalesce(sc.correct, 0) AS correct, sc.score_pct,
       coalesce(b.total_time_taken_in_hrs > t.deadline, false) AS overtime,
       (SELECT count(DISTINCT session_timestamp) FROM user_session_log l
        WHERE l.test_id = p.test_id AND l.student_id = p.student_id) AS logins,
       (SELECT count(*) FROM e WHERE e.test_id = p.test_id AND e.student_id = p.student_id
          AND e.label IN ('late_within_15m', 'late_beyond_15m')) AS late_actions
FROM p LEFT JOIN b USING (test_id, student_id) LEFT JOIN sc USING (test_id, student_id) LEFT JOIN t USING (test_id)
"""

FUNNEL_STAGES_SQL = f"""
WITH v AS ({VISITS_SQL}),
a AS ({FINAL_ANSWERS_SQL}),
tq AS (SELECT DISTINCT test_id, question_id FROM question WHERE test_id IS NOT NULL),
nq AS (SELECT test_id, count(*) AS questions FROM tq GROUP BY ALL),
p AS (SELECT test_id, student_id, count(submission_date) > 0 AS submitted FROM test_assignment GROUP BY ALL),
f AS (SELECT p.*, EXISTS (SELECT 1 FROM v WHERE v.test_id = p.test_id AND v.student_id = p.student_id) AS started,
             (SELECT count(*) FROM a JOIN tq USING (test_id, question_id)
              WHERE a.test_id = p.test_id AND a.student_id = p.student_id) AS n_ans,
             coalesce((SELECT questions FROM nq WHERE nq.test_id = p.test_id), 0) AS nq
      FROM p),
c AS (SELECT test_id, count(*) AS s1, count(*) FILTER (WHERE started) AS s2,
             count(*) FILTER (WHERE started AND n_ans >= 1) AS s3,
             count(*) FILTER (WHERE started AND n_ans >= 1 AND nq > 0 AND n_ans = nq) AS s4,
             count(*) FILTER (WHERE started AND n_ans >= 1 AND nq > 0 AND n_ans = nq AND submitted) AS s5
      FROM f GROUP BY ALL)
SELECT test_id, 'enrolled' AS stage, 1 AS stage_order, s1 AS students, CAST(NULL AS DOUBLE) AS conversion FROM c
UNION ALL SELECT test_id, 'started', 2, s2, CASE WHEN s1 > 0 THEN s2 / s1 END FROM c
UNION ALL SELECT test_id, 'answered_one', 3, s3, CASE WHEN s2 > 0 THEN s3 / s2 END FROM c
UNION ALL SELECT test_id, 'answered_all', 4, s4, CASE WHEN s3 > 0 THEN s4 / s3 END FROM c
UNION ALL SELECT test_id, 'submitted', 5, s5, CASE WHEN s4 > 0 THEN s5 / s4 END FROM c
"""

ANSWER_COPYING_PAIRS_SQL = f"""
WITH k AS ({ANSWER_KEY_SQL}),
w AS (SELECT * FROM ({FINAL_ANSWERS_SQL}) a WHERE question_id IN (SELECT question_id FROM k)
        AND NOT EXISTS (SELECT 1 FROM k WHERE k.question_id = a.question_id AND k.correct_choice_id = a.choice_id)),
p AS (SELECT a.test_id, a.student_id AS student_a, b.student_id AS student_b, count(*) AS both_wrong,
             count(*) FILTER (a.choice_id = b.choice_id
               AND abs(epoch_us(a.answer_timestamp) - epoch_us(b.answer_timestamp)) <= 300000000) AS same_wrong
      FROM w a JOIN w b ON a.test_id = b.test_id AND a.question_id = b.question_id AND a.student_id < b.student_id GROUP BY ALL)
SELECT test_id, student_a, student_b, same_wrong, both_wrong FROM p WHERE same_wrong >= 3
"""
