SELECT * FROM chart_ok
