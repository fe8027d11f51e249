WITH old_reach AS (SELECT customer_id, terminal_id FROM (${radius_join})), new_reach AS (
    SELECT customer_id, terminal_id
    FROM (${upsert_customer_profiles}), terminal_profiles
    WHERE sqrt(pow(x_customer_id - x_terminal_id, 2) + pow(y_customer_id - y_terminal_id, 2)) < 5
)
SELECT *, 'added' AS reach_change FROM (FROM new_reach EXCEPT FROM old_reach)
UNION ALL
SELECT *, 'removed' FROM (FROM old_reach EXCEPT FROM new_reach)
