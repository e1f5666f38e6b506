SELECT inv_id, contract_no, company, inv_p_flag, inv_date FROM invoice_heads
