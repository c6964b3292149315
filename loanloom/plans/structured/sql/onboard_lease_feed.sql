SELECT * FROM current_leases
