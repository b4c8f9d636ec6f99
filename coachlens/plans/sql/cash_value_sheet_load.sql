SELECT * FROM cash_value_sheet
