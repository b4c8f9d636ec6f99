SELECT * FROM outcome_sheet
