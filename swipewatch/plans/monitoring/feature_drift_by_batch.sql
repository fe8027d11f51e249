WITH inputs AS (SELECT batch_start, ${named_input_values} FROM (${model_inputs})), baseline AS (
    SELECT batch_start AS first_batch, input_name, list(value ORDER BY value) AS sorted
    FROM inputs
    WHERE isfinite(value) AND batch_start = (SELECT min(batch_start) FROM inputs)
    GROUP BY ALL
), deciles AS MATERIALIZED (
    SELECT first_batch, input_name, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM baseline
), binned AS (
    SELECT *, len([edge FOR edge IN edges IF edge < value]) AS own_bin
    FROM inputs JOIN deciles USING (input_name)
    WHERE isfinite(value)
), shares AS (
    SELECT batch_start, first_batch, input_name, bin, count(*) AS value_count,
           (count(*) FILTER (own_bin = bin) + 0.5::DOUBLE) / (count(*) + 5) AS share
    FROM binned, range(10) AS bins(bin)
    GROUP BY ALL
)
SELECT p.batch_start, p.input_name, p.value_count, sum((p.share - q.share) * ln(p.share / q.share)) AS psi
FROM shares AS p JOIN shares AS q ON q.batch_start = p.first_batch AND q.input_name = p.input_name AND q.bin = p.bin
WHERE p.batch_start > p.first_batch
GROUP BY ALL
