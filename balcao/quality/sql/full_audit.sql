SELECT check_name, value, status FROM audit_results WHERE load_name = 'export'
