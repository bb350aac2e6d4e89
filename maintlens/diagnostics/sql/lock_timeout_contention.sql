SELECT * FROM contended_tables WHERE contention_rank <= 3
