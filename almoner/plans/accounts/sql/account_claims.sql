FROM account_roster JOIN landed_files ON contains(file_name, 'account_' || account_code)
