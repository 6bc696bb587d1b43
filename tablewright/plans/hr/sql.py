"""DuckDB SQL equivalents of the HR queries, each named after its query function."""

_NAME = "first_name || ' ' || last_name"
_TITLED = "workers JOIN worker_titles ON worker_ref_id = worker_id"

BONUS_TOTALS = """
SELECT worker_ref_id AS worker_id, sum(bonus_amount)::BIGINT AS bonus_total
FROM worker_bonuses GROUP BY 1"""

WORKER_AGES = """
SELECT worker_id, date_sub('second', birth_date, TIMESTAMP '2025-01-01') // 31536000 AS age
FROM workers"""

HIGH_EARNERS = """
SELECT count(*) FILTER (department = 'HR' AND salary > 250000) AS no_of_workers FROM workers"""

BELOW_AVERAGE = f"""
SELECT worker_id, last_name, worker_title AS title, department FROM {_TITLED}
WHERE salary < (SELECT avg(salary) FROM workers)"""

DEPARTMENT_SALARY = """
SELECT department, avg(salary) AS avg_sal, count(*) AS num FROM workers GROUP BY ALL"""

MONTHLY_COMP = f"""
SELECT worker_id, {_NAME} AS name, worker_title AS title,
    (salary + coalesce(bonus_total, 0)) // 12 AS monthly_comp
FROM {_TITLED} LEFT JOIN ({BONUS_TOTALS}) USING (worker_id)"""

NO_BONUS = f"""
SELECT worker_id, upper({_NAME}) AS full_name
FROM workers LEFT JOIN worker_bonuses ON worker_ref_id = worker_id WHERE bonus_amount IS NULL"""

MANAGERS = f"""
SELECT worker_id, {_NAME} AS full_name FROM {_TITLED} WHERE worker_title ILIKE '%manager%'"""

AVERAGE_AGE = f"SELECT avg(age) AS average_age FROM ({WORKER_AGES})"

GUARDED_DELETE = """
SELECT *, num_titles + num_bonuses = 0 AS deleted FROM (
    SELECT worker_id,
        (SELECT count(*) FROM worker_titles WHERE worker_ref_id = worker_id) AS num_titles,
        (SELECT count(*) FROM worker_bonuses WHERE worker_ref_id = worker_id) AS num_bonuses
    FROM workers WHERE department = 'Admin'
)"""

PAYROLL_SUMMARY = """
SELECT count(*) AS num_workers, avg(salary) AS mean_salary, max(salary) AS top_salary
FROM workers"""

SALARY_LIST = """
SELECT department, salary, worker_id FROM workers ORDER BY 1 NULLS FIRST, 2 DESC NULLS LAST, 3"""

BEST_PAID = """
SELECT row_number() OVER (ORDER BY salary DESC NULLS LAST, worker_id) AS place, worker_id, salary
FROM workers QUALIFY place <= 10"""

PAID_ABOVE_AVERAGE = (
    "SELECT worker_id, salary FROM workers QUALIFY salary > avg(salary) OVER ()"
)

SALARIES_TO_QUERY = """
SELECT worker_id, department, salary FROM workers
WHERE salary <= 0 OR (salary > 250000 AND department <> 'HR')"""

INCOMPLETE_WORKERS = """
SELECT worker_id, salary, department, birth_date FROM workers
WHERE salary IS NULL OR department IS NULL OR birth_date IS NULL"""

WORKER_NAMES = f"SELECT worker_id, {_NAME} AS full_name FROM workers"

DEPARTMENT_SPELLINGS = """
SELECT upper(trim(department, ' ')) AS name, count(DISTINCT department) AS num_spellings
FROM workers GROUP BY 1"""

WORKERS_AND_TITLES = """
SELECT worker_id, department, worker_title
FROM workers LEFT JOIN worker_titles ON worker_ref_id = worker_id"""

TITLES_PER_DEPARTMENT = f"""
SELECT department, count(DISTINCT worker_id) AS num_workers,
    count(DISTINCT worker_title) AS num_titles
FROM ({WORKERS_AND_TITLES}) GROUP BY 1"""

YEARLY_PAY = f"""
SELECT worker_id, coalesce(salary, 0) + coalesce(bonus_total, 0) AS yearly_pay
FROM workers LEFT JOIN ({BONUS_TOTALS}) USING (worker_id)"""

TYPICAL_BONUSES = """
SELECT worker_ref_id AS worker_id, trunc(avg(bonus_amount))::BIGINT AS mean_bonus
FROM worker_bonuses GROUP BY 1"""

SALARIES_AFTER_RAISE = """
SELECT worker_id, department, salary + if(department = 'HR', 1000, 0) AS salary FROM workers"""

BONUSES_WITHOUT_CLAWBACKS = """
SELECT * FROM worker_bonuses WHERE bonus_amount >= 0 OR bonus_amount IS NULL"""

PAYMENT_LEDGER = """
SELECT worker_id, 'salary' AS kind, salary AS amount FROM workers
UNION ALL SELECT worker_ref_id, 'bonus_amount', bonus_amount FROM worker_bonuses"""

CONDENSED_TITLES = "SELECT *, count(*) AS row_count FROM worker_titles GROUP BY ALL"

TRANSFERRED_BONUS_TOTALS = BONUS_TOTALS
