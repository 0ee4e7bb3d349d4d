FROM $sale_details
