SELECT cuit, name, is_supplier FROM b2b_company
