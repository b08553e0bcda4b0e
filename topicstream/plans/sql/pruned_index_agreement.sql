-- How many records of each label keep it under the pruned index.
SELECT label, count(*) AS record_count, count(*) FILTER (label = pruned_label) AS unchanged_count,
    unchanged_count / record_count AS agreement
FROM classify_messages JOIN pruned_labels USING (record_id)
GROUP BY label
