-- The verdict in force per reading: the latest one, true winning a tie at that time.
SELECT seq, arg_max(fault, (labeled_at, fault)) AS fault, max(labeled_at) AS labeled_at, count(*) AS n_rows
FROM fault_labels GROUP BY seq
