SELECT * FROM judged WHERE reason IS NOT NULL
