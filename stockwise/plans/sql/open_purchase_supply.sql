WITH @{cte_purchase_supply}
SELECT Material, Plant, StorageLocation, PurchaseOrderQtyOrdered, PurchaseOrderQtyCommitted,
    FuturePurchaseOrderQty, PurchaseOrderQtyATP
FROM purchase
